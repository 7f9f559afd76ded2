"""Settings and input loaders shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.functions.scores import min_score_for_threshold
from kinscope.operators.dense_join import usable_vectors
from kinscope.operators.packing import materialize_vectors
from kinscope.operators.vectorizers import dense_lengths, field_lengths
from kinscope.plans.similarity import DEFAULT_THRESHOLD, SimilarityJob
from kinscope.sources.collection import ROW_KEY, read_index, with_row_keys
from kinscope.sources.snapshot import Snapshot, write_snapshot
from kinscope.sources.tables import read_table, table_path
from kinscope.storage.scratch import materialize, create_scratch_folder

KEYWORD = "flash"
THRESHOLD = DEFAULT_THRESHOLD
ROUNDED_THRESHOLD = min_score_for_threshold(THRESHOLD)
NEIGHBOURS = 10
EMBEDDING_LENGTH = 48


def load_index_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packed field-length vectors for the entire index."""
    return materialize_vectors(field_lengths(read_index(spark, data_dir)))


def load_embedding_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid vectors in ``doc_embeddings``."""
    return usable_vectors(
        read_table(spark, data_dir, "doc_embeddings"),
        "id",
        "embedding",
        EMBEDDING_LENGTH,
    )


def load_record_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero dense field-length vectors of ``file_records``. Ids may not be unique."""
    records = with_row_keys(read_table(spark, data_dir, "file_records"))
    return materialize(dense_lengths(records, "id", ROW_KEY)).where(
        "array_max(weights) > 0"
    )


def build_paged_index(spark: SparkSession, data_dir: str, *columns: str) -> Snapshot:
    """Snapshot the index's ids and the given columns as a paginated source."""
    documents = read_table(spark, data_dir, "index_docs").select("id", *columns)
    return write_snapshot(
        documents, f"{create_scratch_folder(spark, 'snapshot')}/documents"
    )


def run_index_job(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run the similarity job on the index, writing to a scratch folder."""
    source_path = table_path(data_dir, "index_docs")
    fields_path = table_path(data_dir, "index_fields")
    job = SimilarityJob(
        source_path,
        f"{create_scratch_folder(spark, 'job')}/output",
        fields_path,
        **options,
    )
    return job.run(spark, keep_pairs=True)


def level_label(labels: Sequence[int], name: str) -> Column:
    """Return a column that looks up the label using ``level`` as a zero-based index."""
    return F.get(F.lit(list(labels)), F.expr("int(level)")).alias(name)
