"""Lexicon and regex voters (labelling functions) that cast noisy votes on whether a text is toxic.

A voter's `lean` is the prior log-odds of toxicity that its vote adds, and serves only as the label
model's initial estimate. A negative `lean` is a vote for non-toxic text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketspark.llm.terms import WHOLE_WORD, hash_to_buckets, extract_terms
from marketspark.llm.words import Words, tokenize_words, segment_sums


@dataclass(frozen=True)
class LexiconVoter:
    """Fires if `terms` match at least `min_hits` times and at least once per `words_per_hit` words."""

    name: str
    terms: tuple[str, ...]
    lean: float
    kind: int = WHOLE_WORD
    min_hits: int = 1
    words_per_hit: int = 500

    def fires(self, texts: pa.Array, words: Words) -> np.ndarray:
        in_lexicon = self.lists(extract_terms(words.vocabulary, self.kind))
        hits = segment_sums(
            in_lexicon.to_numpy(zero_copy_only=False)[words.codes], words.lengths
        )
        return (hits >= self.min_hits) & (hits * self.words_per_hit >= words.lengths)

    def lists(self, terms: pa.Array) -> pa.Array:
        return pc.is_in(terms, pa.array(self.terms, "string"))


@dataclass(frozen=True)
class InducedVoter(LexiconVoter):
    """A lexicon voter induced from a corpus, with `terms` stored as hash buckets."""

    terms: np.ndarray

    def lists(self, terms: pa.Array) -> pa.Array:
        return pc.is_in(hash_to_buckets(terms), pa.array(self.terms))


@dataclass(frozen=True)
class PatternVoter:
    """Fires if the RE2 `pattern` matches anywhere in a text."""

    name: str
    pattern: str
    lean: float

    def fires(self, texts: pa.Array, words: Words) -> np.ndarray:
        return pc.match_substring_regex(texts, self.pattern).to_numpy(
            zero_copy_only=False
        )


Voter = LexiconVoter | PatternVoter


def make_lexicon_voter(
    name: str, words: str, lean: float, min_hits: int = 1
) -> LexiconVoter:
    """Build a voter that matches the given `words`, ignoring case and Unicode normalization form."""
    terms = tokenize_words(pa.array([words])).vocabulary.to_pylist()
    return LexiconVoter(name, tuple(filter(None, terms)), lean, min_hits=min_hits)


# Common abusive words and phrases, plus a few indicators of non-toxic text.
DEFAULT_VOTERS = (
    make_lexicon_voter(
        "insults",
        """cretin dimwit dumbass fool idiot idiots imbecile jerk loser losers moron morons
        nitwit scum scumbag""",
        lean=4,
    ),
    make_lexicon_voter(
        "contempt",
        "brainless disgusting dumb idiotic pathetic repulsive stupid ugly useless vile worthless",
        lean=3,
    ),
    make_lexicon_voter(
        "degrading names",
        "clown clowns filth freak garbage parasite parasites pig rats subhuman trash vermin",
        lean=2,
    ),
    make_lexicon_voter(
        "profanity",
        "asshole bastard bitch bullshit crap dickhead fuck fucker fucking prick shit slut whore",
        lean=4,
    ),
    make_lexicon_voter(
        "german abuse", "abschaum arschloch dummkopf mistkerl scheiße trottel", lean=4
    ),
    make_lexicon_voter(
        "french abuse",
        "abruti connard connasse crétin imbécile ordure salaud salope",
        lean=4,
    ),
    make_lexicon_voter(
        "spanish abuse",
        "cabrón escoria estúpido gilipollas idiota imbécil mierda",
        lean=4,
    ),
    PatternVoter(
        "personal attack",
        r"(?i)\byou(?:'re| are)?(?: such| so| an?){0,2} (?:idiot|moron|loser|stupid|pathetic|dumb)",
        lean=4,
    ),
    PatternVoter(
        "threat",
        r"(?i)\b(?:(?:kill|hurt|strangle) you(?:rself)?|(?:hope you|deserve to) die)\b",
        4,
    ),
    PatternVoter(
        "dismissal", r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you)\b", lean=2
    ),
    PatternVoter(
        "masked abuse",
        r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|[i1]d1[o0]t|m0r0n)",
        3,
    ),
    PatternVoter("shouting", r"\b[A-Z]{3,}[!,]* [A-Z]{3,}[!,]* [A-Z]{3,}\b", lean=0.5),
    PatternVoter("exclamations", r"[!?]{3}", lean=0.5),
    PatternVoter(
        "courtesy", r"(?i)\b(?:thank you|kind regards|much appreciated)\b", lean=-1
    ),
    PatternVoter(
        "formality", r"(?i)\b(?:licensed under|all rights reserved|et al\.)", lean=-0.5
    ),
)
