import pyarrow.parquet as pq
import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def records_of(data_dir):
    """Return a function that reads selected columns of a table in ``data_dir`` as row tuples."""

    def read_records(table_name, *columns):
        return list(
            zip(
                *pq.read_table(
                    f"{data_dir}/{table_name}.parquet", columns=list(columns)
                )
                .to_pydict()
                .values()
            )
        )

    return read_records
