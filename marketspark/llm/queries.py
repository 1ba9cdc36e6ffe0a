"""Queries that run each corpus operator with its production settings on a folder of tables.

The folder contains `documents`, `pages`, `benchmark` and `labels` as `<name>.parquet`. A third of
the documents, selected by a checksum of the id, is held out: no model is trained on their labels.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    crc32,
    length,
    lit,
    log1p,
    octet_length,
    regexp_count,
    sha2,
    size,
    struct,
    transform,
    when,
)

from marketspark.llm.decontamination import find_overlaps
from marketspark.llm.filter_audit import Rule, audit_filters
from marketspark.llm.fingerprints import OrderMinHash, fingerprint_to_hex
from marketspark.llm.html_extraction import extract_main_text
from marketspark.llm.importance_resampling import (
    fit_importance_model,
    importance_resample,
)
from marketspark.llm.jaccard_join import jaccard_join
from marketspark.llm.language_id import fit_language_model, identify_language
from marketspark.llm.packing import pack_documents
from marketspark.llm.secret_scan import (
    MODEL_KIND,
    STRICT_PATTERNS,
    find_secrets,
    fit_secret_model,
    label_findings_by_rules,
)
from marketspark.llm.sharding import shard_documents
from marketspark.llm.token_alignment import (
    TOKEN_DTYPE,
    align_tokens,
    format_aligned_groups,
    link_agreement,
    link_counts,
)
from marketspark.llm.toxicity import fit_toxicity_model, toxicity_score
from marketspark.llm.url_filter import (
    ALLOW,
    BLOCK,
    find_domains_by_keyword,
    classify_urls,
)
from marketspark.session import broadcast_if_small, create_small_df

TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
NUM_SHARDS = 8

# Crawl rules as (host, path, verdict), and the keywords that put a domain on the blocklist.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
BLOCKED_DOMAIN_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# The audited filters reject texts that are short (A), repetitive (B), heavily uppercase (C),
# contain certain symbols (D) or are exact duplicates (E).
AUDITED_RULES: dict[str, Rule] = {
    "A": lambda text, words: size(words) < 200,
    "B": lambda text, words: size(array_distinct(words)) < size(words) / 2,
    "C": lambda text, words: 100.0 * regexp_count(text, lit("[A-Z]"))
    > 3.0 * length(text),
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}
AUDITED_COPY_FILTER = "E"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row's `doc_id` is in the third held out for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def default_tokenizer(name: str = TOKENIZER_FILE) -> str:
    """Return the path of a production tokenizer file under `TOKENIZER_DIR`."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_join(read_table(spark, folder, "documents"), count_links=False).drop(
        "digest"
    )


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY 1, 2
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets `TOXICITY_THRESHOLD`."""
    documents_df = read_table(spark, folder, "documents")
    model = fit_toxicity_model(
        documents_df, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    score = toxicity_score("text", model).alias("score")
    scored_df = documents_df.select("doc_id", is_held_out().alias("held_out"), score)
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Importance-resample documents towards those labelled high quality.

    The sampling fraction is the fraction of training labels that are high quality.
    """
    documents_df = read_table(spark, folder, "documents").select("doc_id", "text")
    labels_df = read_table(spark, folder, "labels").filter(~is_held_out())
    target_ids_df = broadcast_if_small(
        labels_df.filter(col("quality") == 1).select("doc_id")
    )
    model = fit_importance_model(
        documents_df, documents_df.join(target_ids_df, "doc_id", "left_semi")
    )
    sample_fraction = labels_df.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    return importance_resample(documents_df, model, sample_fraction)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and longest overlap.

    `n_short_items` counts matched items that are too short to be evidence of contamination.
    """
    documents_df = read_table(spark, folder, "documents")
    is_evidence = col("is_evidence")
    overlaps_df = (
        find_overlaps(documents_df, read_table(spark, folder, "benchmark"))
        .groupBy("doc_id")
        .agg(
            count_distinct(when(is_evidence, struct("item_id"))).alias("n_items"),
            F.max(col("end_word") - col("start_word")).alias("overlap_words"),
            count_distinct(when(~is_evidence, struct("item_id"))).alias(
                "n_short_items"
            ),
        )
    )
    return (
        documents_df.select("doc_id")
        .join(overlaps_df, "doc_id", "left")
        .fillna(0, overlaps_df.columns[1:])
        .select(
            "doc_id",
            (col("n_items") > 0).alias("contaminated"),
            *overlaps_df.columns[1:],
        )
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    documents_df = read_table(spark, folder, "documents")
    pieces_df = pack_documents(documents_df, default_tokenizer(), END_OF_DOCUMENT_ID)
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and language mixture."""
    documents_df = read_table(spark, folder, "documents")
    prediction = identify_language(
        "text", fit_language_model(documents_df.filter(~is_held_out()))
    )
    return (
        documents_df.select(
            "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
        )
        .select("doc_id", "held_out", "found.*")
        .withColumnRenamed("lang", "lang_pred")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages_df = read_table(spark, folder, "pages")
    extracted_df = pages_df.select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Order MinHash fingerprint of each document."""
    fingerprint = fingerprint_to_hex(OrderMinHash().fingerprint("text")).alias(
        "fingerprint"
    )
    return read_table(spark, folder, "documents").select("doc_id", fingerprint)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the crawl rules, falling back to the domain blocklist."""
    pages_df = read_table(spark, folder, "pages")
    rules_df = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(
        pages_df, rules_df, find_domains_by_keyword(pages_df, BLOCKED_DOMAIN_WORDS)
    )


URL_VERDICTS_SQL = rf"""
WITH located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        nullif(regexp_extract(host,
            '(?:^|\.)((?:[^.]*-)?(?:{"|".join(BLOCKED_DOMAIN_WORDS)})(?:-[^.]*)?\..+)', 1), '')
            AS blocked_domain
    FROM pages
), rules (rule_host, rule_path, rule_verdict) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, host, path, rule_host || rule_path AS rule,
    coalesce(rule_verdict, if(blocked_domain IS NULL, 'allow', 'block')) AS verdict, blocked_domain
FROM located
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected secrets as `kind:start:end` spans.

    Strict-pattern matches are also summarized with per-kind counts and a SHA-256 digest.
    """
    documents_df = read_table(spark, folder, "documents")
    model = fit_secret_model(label_findings_by_rules(documents_df))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end))
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("found", lambda f: f.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    strict_findings = F.filter("found", lambda finding: finding.kind != MODEL_KIND)
    return documents_df.select(
        "doc_id", find_secrets("text", model).alias("found")
    ).select(
        "doc_id",
        *map(count_findings, STRICT_PATTERNS),
        sha2(format_spans(strict_findings), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents removed per language at each step of every ordering of five filters."""
    documents_df, labels_df = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    label_subsets = {
        "good": labels_df.filter("quality = 1"),
        "toxic": labels_df.filter("toxic = 1"),
    }
    return audit_filters(
        documents_df, AUDITED_RULES, AUDITED_COPY_FILTER, "lang", label_subsets
    )


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct(split(filter_order, ''))) = 5
), visits AS (
    SELECT *, CAST(instr(filter_order, letter) AS INT) AS step, coalesce(
        list_min([instr(filter_order, own) FOR own IN split(fails, '') IF own <> '']), 6) AS gone
    FROM judged, orders, letters
)
SELECT part, filter_order, step,
    count(*) FILTER (gone > step) AS kept,
    count(*) FILTER (gone = step) AS removed,
    count(*) FILTER (gone < step AND contains(fails, letter)) AS redundant,
    count(*) FILTER (fails = letter) AS unique_fails,
    count(*) FILTER (gone = step AND quality = 1) AS good_lost,
    count(*) FILTER (gone = step AND toxic = 1) AS toxic_lost,
    CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM visits
GROUP BY part, filter_order, step, letter
"""


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score corpus agreement."""
    tokenizer_paths = map(default_tokenizer, ALIGNED_TOKENIZER_FILES)
    aligned_df = align_tokens(read_table(spark, folder, "documents"), *tokenizer_paths)

    def count_elements(name: str) -> Column:
        return (length(name) / TOKEN_DTYPE.itemsize).cast("bigint")

    summary_df = aligned_df.select(
        "doc_id",
        count_elements("a_ids").alias("n_a"),
        count_elements("b_ids").alias("n_b"),
        count_elements("a_sizes").alias("n_groups"),
        link_agreement(link_counts(aligned_df)).alias("links"),
        format_aligned_groups().alias("groups"),
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return summary_df.select(
        *summary_df.columns[:4], "links.*", digest.alias("groups_sha256")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards of equal byte size, split by language, source and length."""
    dimensions = {
        "lang": col("lang"),
        "source": col("source"),
        "length": log1p(octet_length("text")),
    }
    sharding = shard_documents(
        read_table(spark, folder, "documents"), dimensions, NUM_SHARDS
    )
    # Adding a shard rebalances all equal-size shards, so `grown_shard` has no stable value.
    return sharding.placements.select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )
