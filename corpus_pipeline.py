"""Pipeline that turns raw documents into a tokenized training sample.

Each stage consumes the full output of the previous stage. All stages except the last preserve their input columns.
Nulls in any column, empty and very long texts, duplicate rows, extra columns and empty tables are all supported; see
each stage for how they are handled.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tillflow.llm import bpe
from tillflow.llm.documents import WHITESPACE, filter_documents_by_keys
from tillflow.llm.jaccard_join import drop_near_duplicates
from tillflow.llm.language_id import filter_by_language_score, train_language_model
from tillflow.llm.line_dedup import remove_repeated_lines
from tillflow.llm.queries import load_default_vocabulary, sample_mixture, read_documents
from tillflow.llm.work import checkpoint_to_parquet, checkpoint_result
from tillflow.session import build_session, short_lived_work
from tillflow.storage.folders import exists

_MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and keep documents mostly written in one known language.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` is filled in. Duplicate rows are
    kept or dropped together.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and recompute ``n_chars``.

    Documents with no words before or after cleaning are dropped. Duplicate rows have the same lines removed.
    """
    cleaned_df = remove_repeated_lines(docs, with_counts=False).filter(
        col("text").rlike(f"[^{WHITESPACE}]")
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group.

    Texts without words never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of all tokens, balanced across sources, languages and topics.

    A null source or language is a separate category. Texts without words are dropped. Duplicate rows are sampled
    together.
    """
    return filter_documents_by_keys(docs, sample_mixture(docs).filter("selected"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; ``round_trip`` flags whether decoding restores the text.

    All rows are kept. Null text is treated as an empty string.
    """
    encoded_df = bpe.encode(docs, load_default_vocabulary(), and_decode=True)
    is_lossless = col("decoded") == coalesce("text", lit(""))
    result_df = encoded_df.withColumns(
        {"n_tokens": size("token_ids").cast("long"), "round_trip": is_lossless}
    )
    return result_df.drop("text", "decoded")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", strip_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet between stages."""

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return checkpoint_result(spark, run_stages)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, int]:
    """Run the pipeline, writing each stage to a subdirectory of ``output``, and return the row count per stage.

    Completed stages are skipped so that an interrupted run can resume; use a different ``output`` for different
    input. An incomplete stage directory raises ``FileExistsError`` rather than being reused or overwritten.
    """
    docs = read_documents(spark, sf_dir)
    row_counts = {"documents": docs.count()}
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{output}/{stage_number}_{name}"
        if not exists(spark, stage_dir):
            with short_lived_work(spark):
                stage(spark, docs, sf_dir).write.option(
                    _MARK_SUCCESS_CONF, "true"
                ).parquet(stage_dir)
        elif not exists(spark, f"{stage_dir}/_SUCCESS"):
            raise FileExistsError(f"{stage_dir} is unfinished; remove it to go on")
        docs = spark.read.parquet(stage_dir)
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    """Run or resume the pipeline from the command line and print the row count per stage."""
    parser = ArgumentParser(
        description="From raw documents to a tokenized training sample."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="folder for the results of the stages; give it again to resume"
    )
    args = parser.parse_args()
    for name, row_count in run_with_checkpoints(
        build_session("corpus pipeline"), args.data, args.output
    ).items():
        print(f"{name}: {row_count}")


if __name__ == "__main__":
    main()
