"""Synthetic labelled findings to bootstrap the secret scanner before any manual review.

All values are randomly generated in the formats of publicly documented credentials, or of harmless
strings that resemble them. None is a real credential.
"""

import string
from collections.abc import Iterator
from random import Random

from marketspark.llm.char_cnn import Excerpt

_HEX = "0123456789abcdef"
_ALNUM = string.ascii_letters + string.digits

# Token formats: prefix, alphabet, and the minimum and maximum length of the random part.
_TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16, 16),
    ("ASIA", string.ascii_uppercase + string.digits, 16, 16),
    ("AIza", _ALNUM + "_-", 35, 35),
    ("eyJ", _ALNUM + "._-", 60, 120),
    ("ghp_", _ALNUM, 36, 36),
    ("glpat-", _ALNUM, 20, 20),
    ("sk-", _ALNUM, 32, 48),
    ("sk_live_", _ALNUM, 24, 32),
    ("xoxb-", _ALNUM + "-", 30, 50),
    ("", _ALNUM + "+/", 24, 64),
    ("", string.ascii_letters, 24, 40),
)
# Key names and context templates for secret and harmless values.
_SECRET_NAMES = (
    """access_key api_key auth client_secret credential pass passphrase password
    private_key pwd secret token""".split()
)
_HARMLESS_NAMES = (
    "build checksum commit date etag file id md5 name order sha1 user version".split()
)
_ASSIGNMENT_TEMPLATES = (
    "{}=|",
    "{} = |",
    '{} = "|"',
    "{}: |",
    '"{}": "|",',
    "{}='|'",
    "--{} |",
    "{} is |",
)
_SECRET_TEMPLATES = ("Authorization: Bearer |", "://admin:|@db.example.com")
_PLACEHOLDERS = (
    """${API_KEY} $PASSWORD <your-token> ******** changeme example os.environ
    placeholder required undefined xxxxxxxxxxxx YOUR_API_KEY [SECRET]""".split()
)

# Words and abbreviations used to build identifiers, and code templates to embed them in.
_NAME_WORDS = """abstract add all argument array async attribute auth base block buffer build bytes
    cache callback char check class client close column config connection context count create data
    decode default dict empty encoding error event exception execute factory file find for format
    frame from function get handler header index init input invalid is item iterator key length list
    load lock manager map max message method module name new node not null object of offset option
    parse password path pointer process public query queue read request result runtime secret self
    server set size socket stack start stream string system table test text thread time to token
    type unicode update user value warning width window with wrapper write year zip""".split()
_NAME_ABBREVIATIONS = """API ASCII CSV DB EOF HTML HTTP ID IO IPv6 ISO8859 JSON OS RFC2047 SQL SSL
    TCP URL UTF8 XML b64 cp1252 float64 int32 md5 py sha256 uint8 utf16 v2 win32 x86""".split()
_CODE_TEMPLATES = (
    *(
        "    {} = |({}",
        "\n    def |(self, ",
        "\nclass |({}):",
        "class {}(|):\n",
        "except |:\n",
    ),
    *(
        "  raise |('",
        "  return |\n",
        "from {} import |",
        "{}({}, |)",
        "\n        |(",
        "\n| = ",
    ),
    *(
        '["{}", "|", "',
        "'|': {},",
        "if {} == |:",
        "# see |",
        ":{}:`|`",
        "new |();",
        "{}(|, {}=",
    ),
)


def generate_synthetic_findings(
    count: int, seed: int = 0
) -> Iterator[tuple[Excerpt, bool]]:
    """Yield `count` (excerpt, is_secret) pairs, alternating secret and harmless examples."""
    generator = _ExampleGenerator(seed)
    for i in range(count):
        is_secret = i % 2 == 0
        value, template = generator.secret() if is_secret else generator.harmless()
        prefix, suffix = template.split("|")
        right_context = (
            suffix + generator.choice([" ", " ", ". ", ", ", "\n"]) + generator.prose()
        )
        yield Excerpt(
            generator.prose() + prefix, value, right_context.rstrip()
        ), is_secret


class _ExampleGenerator(Random):
    """Generates random values, each with a context template in which `|` marks its position."""

    def run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self) -> str:
        onsets = [
            self.run("bcdfghlmnnprrssttvw", 0, 2) for _ in range(self.randint(1, 3))
        ]
        return "".join(onset + self.choice("aeeiou") for onset in onsets)

    def words(self, min_count: int, max_count: int) -> list[str]:
        return [self.word() for _ in range(self.randint(min_count, max_count))]

    def name(self) -> str:
        """Return a random identifier or product name in a common casing style."""
        pools = [_NAME_WORDS] * 5 + [
            _NAME_ABBREVIATIONS,
            self.words(1, 1),
            self.words(1, 1),
        ]
        parts = [self.choice(self.choice(pools)) for _ in range(self.randint(2, 4))]
        capitalised = [part[0].upper() + part[1:] for part in parts]
        snake = "_".join(parts)
        pascal = "".join(capitalised)
        camel = parts[0] + "".join(capitalised[1:])
        return self.choice([pascal, pascal, camel, snake, snake.upper(), "_" + pascal])

    def code(self) -> tuple[str, str]:
        """Return an identifier or constant with a source code or documentation template."""
        qualifiers = self.choices(
            [*_NAME_WORDS, self.name()], k=self.choice([0, 0, 1, 1, 2])
        )
        value = self.choice("...-/").join([*qualifiers, self.name()])
        if self.random() < 0.1:
            return (
                f"{value}({self.choice(_NAME_WORDS)}",
                f"{self.choice(_SECRET_NAMES)}=|",
            )
        if self.random() < 0.05:
            return f"//{self.word()}.org/{value}{self.number(0, 5)}", "https:|"
        template = self.choice(_CODE_TEMPLATES).format(*self.choices(_NAME_WORDS, k=3))
        return value, self.choice([template, template, "|"])

    def number(self, min_digits: int, max_digits: int) -> str:
        return self.run(string.digits, min_digits, max_digits)

    def prose(self) -> str:
        apply_case = self.choice([str.lower, str.lower, str.capitalize, str.upper])
        words = self.choice(
            [self.words(0, 7), self.choices(_NAME_WORDS, k=self.randint(0, 4))]
        )
        number = f" {self.number(1, 6)} "
        separators = [" "] * 12 + [
            ", ",
            ". ",
            ".\n",
            "é ",
            "!! ",
            " | ",
            "*** ",
            number,
        ]
        return apply_case("".join(word + self.choice(separators) for word in words))

    def setting(self, names: list[str]) -> str:
        name = self.choice([str.lower, str.lower, str.upper, str.title])(
            self.choice(names)
        )
        return self.choice(_ASSIGNMENT_TEMPLATES).format(name)

    def secret(self) -> tuple[str, str]:
        key_template = self.choice(
            [self.setting(_SECRET_NAMES)] * 8 + list(_SECRET_TEMPLATES)
        )
        if self.random() < 0.5:
            prefix, *body_spec = self.choice(_TOKEN_FORMATS)
            code_template = self.choice(['{}("|")', "    {} = '|'\n"]).format(
                self.name()
            )
            return prefix + self.run(*body_spec), self.choice(
                [key_template, "|", "|", '"|"', code_template]
            )
        values = (
            self.run(self.choice([_HEX, _HEX.upper()]), 16, 64),
            self.run(_ALNUM + "!#$%&*", 8, 24),
            self.run(string.ascii_lowercase + string.digits, 10, 32),
            "".join(self.words(2, 3)).title()
            + self.number(1, 4)
            + self.run("!#$", 0, 1),
        )
        return self.choice(values), key_template

    def harmless(self) -> tuple[str, str]:
        if self.random() < 0.5:
            return self.code()
        key_template = self.setting(_HARMLESS_NAMES)
        draw = self.random()
        if draw < 0.15:
            value = self.choice([self.choice(_PLACEHOLDERS), "".join(self.words(2, 3))])
            return value, self.setting(_SECRET_NAMES)
        if draw < 0.25:
            return self.run(_HEX, 12, 64), self.choice(
                [key_template, key_template, "|"]
            )
        if draw < 0.4:
            user = f"{self.choice([self.word(), self.run(string.ascii_lowercase, 4, 12)])}."
            user = self.choice([str.lower, str.title, str.upper])(
                user + self.number(1, 4)
            )
            domain = f"{self.word()}{self.number(0, 2)}.{self.word()}.{self.choice(['com', 'org'])}"
            return self.choice([(user, f"|@{domain}"), (domain, f"{user}@|")])
        values = (
            self.number(12, 40),
            f"{self.number(1, 3)}.{self.number(10, 30)}",
            ".".join(self.number(1, 3) for _ in range(4)),
            "-".join(self.number(2, 4) for _ in range(4)),
            "-".join(self.run(_HEX, size, size) for size in (8, 4, 4, 4, 12)),
            f"20{self.number(2, 2)}-0{self.number(1, 1)}-1{self.number(1, 1)}T{self.number(2, 6)}",
            self.word() + "".join(map(str.title, self.words(2, 4))) + self.number(0, 2),
            self.choice("-_/.").join([*self.words(2, 5), self.number(1, 6)]),
            self.choice("-_.").join([*self.words(2, 3), self.number(1, 6)]).upper(),
            f"//{self.word()}.example.com/{self.word()}/{self.number(2, 6)}.html",
            f"{self.word()}-{self.number(1, 2)}.{self.number(1, 2)}.{self.number(1, 2)}.tar.gz",
        )
        return self.choice(values), self.choice([key_template, "|", "|", '"|"'])
