"""Tests for reading, archiving and restoring exports. Malformed lines are synthetic."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from tests.made_up import HEADER, export_line, make_result
from yardbook.sources.layout import RESULT_COLUMNS
from yardbook.sources.tables import import_exports, read_results

SPECIAL_CHARS_NAME = ' Kip "Wedge", Jr.\\ '


def test_import_does_not_overwrite_existing_tables(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    data_dir = str(tmp_path / "data")
    export_path.write_text(f"{HEADER}\n{export_line(make_result(sg=0.5))}\n")
    import_exports(spark, str(export_path), data_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        import_exports(spark, str(export_path), data_dir)
    stored_df = read_results(spark, data_dir)
    assert stored_df.dtypes == list(RESULT_COLUMNS.items())
    assert stored_df.toArrow().to_pylist() == [make_result(sg=0.5)]
