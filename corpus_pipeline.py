"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns.

Run it as ``python corpus_pipeline.py CORPUS OUTPUT``, or likewise with ``spark-submit``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from filequay.llm import pii, quality_classifier, queries, simhash
from filequay.session import get_session, materialize, temporary_work
from filequay.sources.archive import read_archive


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels.

    Null text is scored as empty text, and duplicate rows get the same result. If there are no
    labels, all documents are kept.
    """
    labels = queries.read_training_labels(spark, sf_dir, queries.QUALITY_FOLD)
    model = quality_classifier.train_quality(docs, labels)
    return quality_classifier.filter_by_quality(docs, model, queries.SCORE_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each near-duplicate cluster.

    Exact duplicates share a cluster, as do all texts that are null or contain no words.
    """
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for the modified texts.

    No rows are dropped. Null, empty and PII-free texts are unchanged.
    """
    return pii.mask_personal_data(docs, pii.train_span_model(docs), length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights, then shuffle them.

    A document sampled twice yields two rows. Texts with no words are never sampled. A null source
    is treated as a separate source.
    """
    return queries.build_standard_mix(docs).documents


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids``, a token count and two digests.

    Null and empty texts have no tokens. Output columns overwrite input columns of the same name.
    """
    return queries.with_tokens(docs).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_archive(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised mix."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenised documents")
    args, spark = parser.parse_args(), get_session()
    with temporary_work(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
