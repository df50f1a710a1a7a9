"""Build training sequences from raw documents: quality and toxicity filtering, deduplication, decontamination, packing.

Each stage takes the session, the previous stage's output, and the input table directory. Both classifiers are
trained on that directory's labelled documents, including those dropped by earlier stages.
Stages that send text to Python workers reduce the session's Arrow batch size, and ``run`` restores it.
"""

from pyspark.sql import DataFrame, SparkSession

from clicktraits.llm import decontamination, packing, quality, simhash, toxicity
from clicktraits.llm.queries import (
    END_ID,
    MAX_BIT_DISTANCE,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
)
from clicktraits.llm.tokenizing import resolve_tokenizer_path
from clicktraits.session import ARROW_BATCH_OPTION, limit_arrow_batches, session_options
from clicktraits.sources.files import TemporaryFolder
from clicktraits.sources.scratch import get_checkpoint_root, scratch_scope
from clicktraits.sources.tables import read_table, write_table

# Each task holds several off-heap copies of a batch, and the allocators retain that memory for later stages.
_TEXT_BYTES_PER_BATCH = 4 << 20


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at least 0.5 under a rule ensemble trained on ``labels.quality``."""
    model = quality.fit_rule_ensemble(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, model)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below 0.5 under a linear model trained on ``labels.toxic``."""
    limit_arrow_batches(spark, _TEXT_BYTES_PER_BATCH)
    model = toxicity.fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, including variants with different numbers, names or units."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per chunk with its token ids and position."""
    limit_arrow_batches(spark, _TEXT_BYTES_PER_BATCH)
    return packing.explode_pieces(
        packing.pack_documents(
            docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
        )
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``. Each stage's output is stored as Parquet until the next stage completes.

    The filters treat null text as empty, evaluate each row with a null or duplicate id on its own text, and pass all
    columns through unchanged. Texts are evaluated without truncation, and packing splits long ones into chunks.
    Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        stage_folder = TemporaryFolder(spark, get_checkpoint_root(spark))
        with scratch_scope(), session_options(
            spark, {ARROW_BATCH_OPTION: spark.conf.get(ARROW_BATCH_OPTION)}
        ):
            docs = write_table(stage(spark, docs, sf_dir), stage_folder.path, name)
        if previous_folder:
            previous_folder.discard()
        previous_folder = stage_folder
    return docs
