import re

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def runs_python(monkeypatch, capsys):
    """Return a check for whether a DataFrame, or any intermediate Parquet write, runs Python on the executors."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_parquet(writer, *args, **kwargs)

    def plan_uses_python(df) -> bool:
        df.explain()
        return bool(
            re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plan_uses_python
