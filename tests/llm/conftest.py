from collections.abc import Callable

import pytest

from tests.llm.corpus import documents


@pytest.fixture(autouse=True)
def few_partitions(settings) -> None:
    settings("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def folder_of(spark, tmp_path) -> Callable[..., str]:
    """Return a helper that writes rows as the ``documents`` table in a temporary data directory."""

    def write_documents(rows: list[tuple], conflicting_cols: str = "") -> str:
        documents(spark, rows, conflicting_cols).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        return str(tmp_path)

    return write_documents
