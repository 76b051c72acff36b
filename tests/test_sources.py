import pytest

from tallyloom.functions.spec import PERSON_COLUMNS
from tallyloom.sources import codebook as CB
from tallyloom.sources.tables import read_persons, read_table
from tests.conftest import tables_dir
from tests.oracle import assert_same, duckdb_result


def _t(spark, data, name):
    return read_table(spark, tables_dir(data), name)


@pytest.mark.parametrize("fn,sql", [
    (CB.codebook_variables, CB.CODEBOOK_VARIABLES_SQL),
    (CB.codebook_value_labels, CB.CODEBOOK_VALUE_LABELS_SQL),
    (CB.codebook_layout_diff, CB.CODEBOOK_LAYOUT_DIFF_SQL),
])
def test_codebook_matches_duckdb(spark, fn, sql):
    assert_same(fn(_t(spark, "sf0.01", "codebook_vars")), sql, tables_dir("sf0.01"))


def test_data_dictionary_covers_table_columns(spark):
    d = tables_dir("sf0.01")
    persons = read_persons(spark, d)
    got = CB.data_dictionary(persons, _t(spark, "sf0.01", "codebook_vars"))
    names = {r.var_name for r in got.select("var_name").distinct().collect()}
    assert names == set(PERSON_COLUMNS)
    want = duckdb_result("""SELECT SUM(GREATEST(COALESCE(len(categories), 0), 1)) n FROM codebook_vars
                            WHERE codebook_file = (SELECT MAX(codebook_file) FROM codebook_vars)""", d)
    assert got.count() == int(want.n[0])
