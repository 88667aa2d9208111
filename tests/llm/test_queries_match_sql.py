"""Test that each corpus query with a DuckDB SQL equivalent returns the same rows as that SQL."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cabcarbon.llm import queries
from cabcarbon.queries.catalog import get_equivalent_sql
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def folder(tmp_path_factory, sample_folder):
    """Create a directory of sample documents and embeddings, duplicating some vectors under new IDs."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    (corpus_dir / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    vectors = pq.read_table(f"{sample_folder}/embeddings.parquet")
    duplicates = vectors[:50].set_column(
        0, "vec_id", pc.add(vectors["vec_id"][:50], 10**6)
    )
    pq.write_table(
        pa.concat_tables([vectors, duplicates]), corpus_dir / "embeddings.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.license_report,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
    ],
)
def test_query_matches_equivalent_sql(spark, folder, query):
    actual = query(spark, folder).toArrow()
    expected = run_sql(get_equivalent_sql(query), folder)
    sort_key = actual.column_names[0]
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )
