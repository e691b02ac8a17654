"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. A stage consumes the full output of the previous one, and all but the last preserve the
input columns. Null text is treated as empty, rows with null or duplicate ids are processed
normally, and every stage accepts empty input. No stage splits a text across tasks, so a task needs
memory of up to fifty times the size of its longest text.

``run`` returns the sequence assignment of each document piece. ``prepare_corpus`` writes the
cleaned texts and the token sequences themselves.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillroll.llm.decontamination import find_contamination
from tillroll.llm.language import identify_languages, train_language_model
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.packing import assemble_sequences, assign_sequences
from tillroll.llm.queries import (
    SEQUENCE_LENGTH,
    document_pieces,
    pack_documents,
    read_table,
)
from tillroll.llm.steps import passing_steps, store, materialize_table
from tillroll.llm.suffix_dedup import remove_repeated_bytes


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    The model is trained on the rows with a ``lang`` label. If there are none, nothing can be
    classified and the input is returned unchanged.
    """
    model = train_language_model(docs)
    if model is None:
        return docs
    return _restore_column_names(
        identify_languages(_alias_passthrough_columns(docs), model).filter(
            ~col("ambiguous")
        ),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document per near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return _restore_column_names(
        near_duplicate_groups(_alias_passthrough_columns(docs), threshold=0.8).filter(
            "kept"
        ),
        docs,
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier, and drop documents emptied as a result.

    ``n_chars`` is recomputed for modified texts. Documents with nothing removed are unchanged.
    """
    deduped_df = remove_repeated_bytes(_alias_passthrough_columns(docs), length=100)
    is_unchanged = col("n_removed") == 0
    updates = {"text": when(is_unchanged, col("text")).otherwise(col("kept_text"))}
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(is_unchanged, col("n_chars")).otherwise(length)
    filtered_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_bytes")))
    return _restore_column_names(filtered_df.withColumns(updates), docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a copy of an item from the ``benchmark`` table."""
    flagged_df = find_contamination(
        _alias_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged_df.filter(~col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def prepare_corpus(
    spark: SparkSession,
    sf_dir: str,
    folder: str,
    languages: Collection[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write a training corpus to the new tables ``documents`` and ``sequences``, and return both.

    ``documents`` holds the cleaned texts, with the input columns plus ``lang_pred``. Each sequence
    has its token ``ids``, as little-endian unsigned 32-bit integers, and its pieces' ``offsets``.

    Args:
        languages: The predicted languages to keep; defaults to all. If no document is labelled,
            no model is trained and every prediction is ``und``.
    """
    docs = read_table(spark, sf_dir, "documents").drop("lang_pred")
    model = train_language_model(docs)
    predictions_df = identify_languages(_alias_passthrough_columns(docs), model)
    if model is not None:
        predictions_df = predictions_df.filter(~col("ambiguous"))
    if languages is not None:
        predictions_df = predictions_df.filter(col("lang_pred").isin(list(languages)))
    docs = _restore_column_names(predictions_df, docs, "lang_pred")
    with passing_steps(spark) as materialize:
        for _, stage in STAGES[1:-1]:
            docs = stage(spark, materialize(docs), sf_dir)
        docs = materialize_table(docs, f"{folder}/documents")
    assignments_df = assign_sequences(document_pieces(docs), SEQUENCE_LENGTH)
    return docs, materialize_table(
        assemble_sequences(assignments_df), f"{folder}/sequences"
    )


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias the columns that no stage reads, so operator output columns cannot overwrite them."""
    used_columns = ("doc_id", "text", "n_chars")
    aliases = [
        name if name in used_columns else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return docs.toDF(*aliases)


def _restore_column_names(
    aliased_df: DataFrame, docs: DataFrame, *extra_columns: str
) -> DataFrame:
    return aliased_df.select(
        *_alias_passthrough_columns(docs).columns, *extra_columns
    ).toDF(*docs.columns, *extra_columns)
