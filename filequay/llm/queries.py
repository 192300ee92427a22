"""Predefined jobs that run each operator on a corpus, with equivalent SQL where possible.

A corpus is a directory with the Parquet tables ``documents``, ``labels``, ``embeddings`` and
``pages``. Each job takes ``(spark, corpus)``. The SQL uses the DuckDB dialect.
"""

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from filequay.llm import (
    bpe,
    katz,
    mixing,
    mtree,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    toxicity,
    url_filter,
)
from filequay.llm.pii_patterns import PATTERNS
from filequay.sources.archive import read_archive

# Holdout folds as (modulus, remainder): a document is held out if crc32(id) % modulus == remainder.
LANGUAGE_MODEL_FOLD = (7, 2)
TOXICITY_FOLD = (4, 2)
QUALITY_FOLD = (5, 0)

# Classifier scores at or above this threshold are predicted positive.
SCORE_THRESHOLD = 0.3

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2

QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5

SITE_VERDICTS = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}

TOKENIZER_FILE = "word_bpe_49k.json"


def held_out(fold: tuple[int, int]) -> Column:
    modulus, remainder = fold
    return (crc32(col("doc_id").cast("string")) % modulus == remainder).alias(
        "held_out"
    )


def read_training_labels(
    spark: SparkSession, corpus: str, fold: tuple[int, int]
) -> DataFrame:
    return read_archive(spark, corpus, "labels").filter(~held_out(fold))


def build_standard_mix(docs: DataFrame) -> mixing.MixResult:
    """Build a mix targeting 1.5x the corpus word count, assigning source weights round-robin."""

    def assign_weights(sources: list[mixing.Source]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mixing.mix_sources(docs, assign_weights, MIX_SCALE, MAX_EPOCHS)


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, the token count, and SHA-256 digests of the ids and the decoded text."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    codec = bpe.load_codec(docs.sparkSession, f"{directory}/{TOKENIZER_FILE}")
    summary_columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "ids_sha256": sha2(
            array_join(col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        bpe.encode_and_decode(docs, codec).withColumns(summary_columns).drop("decoded")
    )


def _read_texts(spark: SparkSession, corpus: str) -> DataFrame:
    return read_archive(spark, corpus, "documents", spread=True).select(
        "doc_id", "text"
    )


def _select_predictions(scored: DataFrame, fold: tuple[int, int]) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(fold), "score", predicted)


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""
    docs = _read_texts(spark, corpus)
    detected = pii.find_personal_data(docs, pii.train_span_model(docs))

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return detected.selectExpr(
        "*", "filter(spans, s -> s.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on 6/7 of the corpus."""
    model, scores = katz.train_and_score(
        _read_texts(spark, corpus), ~held_out(LANGUAGE_MODEL_FOLD)
    )
    return scores.select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLD),
        "n_tokens",
        "n_known",
        lit(model.estimator.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_texts(spark, corpus))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


TEXT_METRICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) t(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def quality_rule_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Evaluate the prose rules on each document, flagging length or repetition failures."""
    docs = _read_texts(spark, corpus)
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality_rules.apply_cascade(
        docs, quality_rules.plan_cascade(docs), report=metrics
    )
    short = f"n_words < {quality_rules.MIN_WORDS}"
    repetitive = f"100 * n_repeat_words > {quality_rules.MAX_REPEAT_PERCENT} * n_words"
    return results.selectExpr(
        "doc_id", *metrics, f"{short} OR {repetitive} AS base_failed", "kept"
    )


SOURCE_SIZES_SQL = r"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
       (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""


def source_mix_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report how many words the standard mix takes from each document, with its source's target."""
    return build_standard_mix(
        read_archive(spark, corpus, "documents", spread=True)
    ).report


TOP_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def top_inner_products(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the exact top 5 neighbours by inner product of every 50th vector, excluding itself."""
    vectors = mtree.quantize(
        read_archive(spark, corpus, "embeddings"), "vec_id", "embedding"
    )
    queries = vectors.filter(col("id") % QUERY_STRIDE == 0)
    neighbours = mtree.search(mtree.build_index(vectors), queries, NUM_NEIGHBOURS)
    return neighbours.withColumnRenamed("id", "vec_id")


SITE_RULE_MATCHES_SQL = """
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(site, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'),
           ('com', '/de/')
)
SELECT page_id, host, path, max_by(site || prefix, length(site || prefix)) AS rule
FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY ALL
"""


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Classify each page by the longest matching site rule, falling back to host keyword rules.

    ``decided_by`` is the rule that was applied, of either type.
    """
    pages = read_archive(spark, corpus, "pages").select("page_id", "url")
    rules = [
        *url_filter.build_site_rules(SITE_VERDICTS),
        *url_filter.build_host_word_rules(),
    ]
    results = url_filter.filter_urls(pages, rules).withColumnRenamed(
        "rule", "decided_by"
    )
    site_rule = when(col("decided_by").isin(*SITE_VERDICTS), col("decided_by")).alias(
        "rule"
    )
    return results.select("page_id", "host", "path", site_rule, "verdict", "decided_by")


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 75% of the labels."""
    docs = _read_texts(spark, corpus)
    model = toxicity.train_toxicity(
        docs, read_training_labels(spark, corpus, TOXICITY_FOLD)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model, output="score"), TOXICITY_FOLD
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    docs = _read_texts(spark, corpus)
    model = quality_classifier.train_quality(
        docs, read_training_labels(spark, corpus, QUALITY_FOLD)
    )
    return _select_predictions(
        quality_classifier.score_quality(docs, model, output="score"), QUALITY_FOLD
    )


def token_digests(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized = with_tokens(_read_texts(spark, corpus))
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
