"""Publishing the person table with its answers: both or neither."""

import pytest
from pyspark.sql import functions as F

from tallyloom import jobs
from tallyloom.plans import publishing
from tallyloom.plans.reports import published_answers
from tallyloom.sources.tables import read_persons, read_table
from tests.conftest import tables_dir


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def delivery(spark):
    d = tables_dir("odd")
    return read_persons(spark, d), read_table(spark, d, "extract_lines"), read_table(spark, d, "codebook_vars")


def test_table_and_answers_change_together(spark, scratch_dir, delivery):
    persons, lines, codebook = delivery
    root = f"{scratch_dir}/published"
    publishing.start(persons, root)
    first = [rows(x) for x in publishing.read_published(spark, root)]
    assert first == [rows(persons), rows(published_answers(persons))]

    # The weight is missing, or the job fails after the new rows are written: readers notice nothing.
    with pytest.raises(ValueError, match="ASECWT"):
        publishing.publish_extract(lines, codebook.where("var_name <> 'ASECWT'"), root)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(publishing, "published_answers", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publishing.publish_extract(lines, codebook, root)
    assert [rows(x) for x in publishing.read_published(spark, root)] == first

    for _ in range(2):  # publishing the same extract again changes nothing
        publishing.publish_extract(lines, codebook, root)
        merged, answers = publishing.read_published(spark, root)
        assert rows(merged) == rows(jobs.upsert_sample(spark, tables_dir("odd"))) != first[0]
        assert rows(answers) == rows(published_answers(merged))


def test_answers_are_those_that_the_revisions_announce(spark):
    d = tables_dir("odd")
    revised = jobs.answer_revisions(spark, d).where("status <> 'removed'")
    key = ["question", "YEAR", "segment", "metric"]
    assert rows(revised.select(*key, F.col("new_value").alias("value"))) == rows(jobs.publish_answers(spark, d))
