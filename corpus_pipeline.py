"""Pipeline that turns raw documents into packed training sequences in five ``duebook.llm`` stages.

Each stage is written to Parquet and read back by the next, so an executor failure recomputes at
most one stage. The first stage drops null and empty texts. A table that is or becomes empty
produces no sequences. Extra columns are preserved by every stage except the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from duebook.llm import recipe
from duebook.llm.frames import pack_row_struct
from duebook.llm.jaccard_join import drop_near_duplicates
from duebook.llm.language import fit_language_model, filter_by_language
from duebook.llm.mixing import mix_sources
from duebook.llm.packing import pack_documents, explode_pieces
from duebook.llm.repeats import remove_repeats
from duebook.runtime import new_work_folder
from duebook.sources.inputs import table_path


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be identified, with ``lang`` set to that language.

    The model is trained on the documents' own labels, so the result is empty if none is labeled.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each cluster's lowest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte substrings and drop any documents left empty."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; copies keep their ``doc_id``.

    The result is repartitioned so that copies of a document rarely end up in the same sequence.
    """
    mixed_df = mix_sources(
        docs.select(pack_row_struct(docs), "doc_id", "source", "text"),
        recipe.MIXTURE_CONFIG,
    )
    return mixed_df.repartition("doc_id", "copy").select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return explode_pieces(
        pack_documents(docs, recipe.VOCABULARY, recipe.PACKING_CONFIG)
    )


STAGES = [
    ("language_id", keep_identified),
    ("jaccard_join", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing to the shared work folder."""
    work_dir = new_work_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
