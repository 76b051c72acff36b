"""Table-level entry points: one function per analysis, taking (spark, tables_dir).

``tables_dir`` is a folder holding the survey tables as Parquet
(``persons.parquet``, ``extract_lines.parquet``, ``codebook_vars.parquet``,
``samples.parquet``, ``relationships.parquet``).  Each function reads what it
needs and returns a DataFrame.  Most are lazy; ingestion, upserts, streams, the
logistic model and exact quantiles run jobs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.spec import PERSON_COLUMNS
from tallyloom.plans import change, households, labour, models, panel, profiling, publishing, reports, wages
from tallyloom.sources import codebook, ingest
from tallyloom.streaming import jobs as streams
from tallyloom.sources.tables import read_person_table, read_persons, read_table, table_source, work_dir, write_by_year


# Labour market.

def young_unemployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.young_unemployment(read_persons(spark, tables_dir))


def all_unemployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.all_unemployment(read_persons(spark, tables_dir))


def young_grad_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.young_grad_wages(read_persons(spark, tables_dir))


def young_grad_part_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.young_grad_part_time(read_persons(spark, tables_dir))


def young_employment_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.young_employment_ratio(read_persons(spark, tables_dir))


def grad_wage_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.grad_wage_comparison(read_persons(spark, tables_dir))


def young_unemployment_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.young_unemployment_by_sex(read_persons(spark, tables_dir))


def unemployment_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.unemployment_gap(read_persons(spark, tables_dir))


def unemployed_youth_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.unemployed_youth_rows(read_persons(spark, tables_dir))


def unemployed_youth_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.unemployed_youth_counts(read_persons(spark, tables_dir))


def young_unemployment_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.young_unemployment_aligned(read_persons(spark, tables_dir))


def young_unemployment_zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.young_unemployment_zero_fill(read_persons(spark, tables_dir))


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.year_over_year_change(read_persons(spark, tables_dir))


def unemployment_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.unemployment_by_age_band(read_persons(spark, tables_dir))


def unemployment_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.unemployment_by_education(read_persons(spark, tables_dir))


def unemployment_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.unemployment_by_industry(read_persons(spark, tables_dir))


def participation_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.participation_by_sex(read_persons(spark, tables_dir))


def part_time_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.part_time_by_age_band(read_persons(spark, tables_dir))


def young_wage_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.young_wage_by_sex(read_persons(spark, tables_dir))


def unemployment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labour.unemployment_rollup(read_persons(spark, tables_dir))


# Households.

def household_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return households.household_summary(read_persons(spark, tables_dir))


def multi_person_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    return households.multi_person_households(read_persons(spark, tables_dir))


def household_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return households.household_members(read_persons(spark, tables_dir))


def household_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return households.household_size_distribution(read_persons(spark, tables_dir))


def earner_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    return households.earner_households(read_persons(spark, tables_dir))


def population_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return households.population_totals(read_persons(spark, tables_dir))


def distinct_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    return households.distinct_households(read_persons(spark, tables_dir))


def panel_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return households.panel_match_rate(read_persons(spark, tables_dir))


def young_adults_with_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return households.young_adults_with_parents(read_persons(spark, tables_dir), read_table(spark, tables_dir, "relationships"))


# Profiling and validation.

def extract_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.extract_summary(read_persons(spark, tables_dir))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe_columns(read_persons(spark, tables_dir))


def summarize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.summarize_columns(read_persons(spark, tables_dir))


def summarize_columns_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.summarize_columns_exact(read_persons(spark, tables_dir))


def key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.key_uniqueness(read_persons(spark, tables_dir))


def repeated_person_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.repeated_person_keys(read_persons(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.preview_rows(read_persons(spark, tables_dir))


def group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.group_counts(read_persons(spark, tables_dir))


def approx_distinct_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_persons(read_persons(spark, tables_dir))


def sentinel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.sentinel_profile(read_persons(spark, tables_dir))


# Codebooks and deliveries.

def codebook_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codebook.codebook_variables(read_table(spark, tables_dir, "codebook_vars"))


def codebook_value_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codebook.codebook_value_labels(read_table(spark, tables_dir, "codebook_vars"))


def data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codebook.data_dictionary(read_persons(spark, tables_dir),
                                    read_table(spark, tables_dir, "codebook_vars"))


def codebook_layout_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codebook.codebook_layout_diff(read_table(spark, tables_dir, "codebook_vars"))


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.decode_all(read_table(spark, tables_dir, "extract_lines"),
                             read_table(spark, tables_dir, "codebook_vars"))


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.malformed_lines(read_table(spark, tables_dir, "extract_lines"),
                                  read_table(spark, tables_dir, "codebook_vars"))


def raw_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.line_quality(read_table(spark, tables_dir, "extract_lines"),
                               read_table(spark, tables_dir, "codebook_vars"))


def extract_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2019 and 2024 annual-supplement samples with the working variables."""
    return ingest.extract_subset(
        read_persons(spark, tables_dir), read_table(spark, tables_dir, "samples"),
        ["s2019_03a", "s2024_03a"],
        ["AGE", "SEX", "EDUC", "EMPSTAT", "LABFORCE", "OCC", "IND", "INCWAGE", "UHRSWORKT", "ASECWT"])


def dedupe_person_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated person table partitioned by year and return it."""
    persons = read_persons(spark, tables_dir)
    out = work_dir(spark, "persons-deduplicated")
    write_by_year(ingest.dedupe_persons(persons), out)
    return read_person_table(spark, out, columns=persons.columns)


def ingest_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the newest extract into a fresh folder and return the written table."""
    base = work_dir(spark, "ingest")
    report = ingest.ingest_extract(read_table(spark, tables_dir, "extract_lines"),
                                   read_table(spark, tables_dir, "codebook_vars"),
                                   f"{base}/persons", f"{base}/quarantine")
    return read_person_table(spark, report.table_path, columns=report.column_names)


def partitioned_copy(spark: SparkSession, tables_dir: str) -> str:
    """Write the person table partitioned by year into a fresh folder; the published table stays as it is."""
    path = work_dir(spark, "persons-table")
    write_by_year(read_persons(spark, tables_dir), path)
    return path


def upsert_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person table after the newest extract has replaced the survey years that it carries."""
    table = partitioned_copy(spark, tables_dir)
    ingest.upsert_extract(read_table(spark, tables_dir, "extract_lines"), read_table(spark, tables_dir, "codebook_vars"),
                          table, f"{table}-quarantine")
    return read_person_table(spark, table, columns=list(PERSON_COLUMNS))


def code_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.code_usage(read_persons(spark, tables_dir), read_table(spark, tables_dir, "codebook_vars"))


# Panel of linked persons.

def linked_person_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.linked_person_pairs(read_persons(spark, tables_dir))


def employment_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.employment_transitions(read_persons(spark, tables_dir))


def wage_growth_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.wage_growth_linked(read_persons(spark, tables_dir))


def inconsistent_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.inconsistent_links(read_persons(spark, tables_dir))


def degree_job_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.degree_job_moves(read_persons(spark, tables_dir), read_table(spark, tables_dir, "occupations"))


def linked_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.linked_weights(read_persons(spark, tables_dir))


# Wages.

def occupation_wage_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wages.occupation_wage_medians(read_persons(spark, tables_dir))


def weighted_wage_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wages.weighted_wage_deciles(read_persons(spark, tables_dir))


def weighted_median_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wages.weighted_median_wages(read_persons(spark, tables_dir))


def wage_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wages.wage_quantiles_approx(read_persons(spark, tables_dir))


def wage_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wages.wage_histogram(read_persons(spark, tables_dir))


def top_occupations_young_grads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wages.top_occupations_young_grads(read_persons(spark, tables_dir),
                                             read_table(spark, tables_dir, "codebook_vars"))


def real_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wages.real_wages(read_persons(spark, tables_dir), read_table(spark, tables_dir, "price_index"))


def degree_mismatch_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wages.degree_mismatch_by_occupation(read_persons(spark, tables_dir), read_table(spark, tables_dir, "occupations"))


# Models.

def unemployment_logit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.unemployment_logit(read_persons(spark, tables_dir))


def unemployment_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.unemployment_risk_scores(read_persons(spark, tables_dir))


def bootstrap_standard_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.bootstrap_standard_errors(read_persons(spark, tables_dir))


def unemployment_linearized_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.unemployment_linearized_errors(read_persons(spark, tables_dir))


def gap_change_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.gap_change_significance(read_persons(spark, tables_dir))


# Change between the compared years.

def young_share_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change.young_share_by_occupation(read_persons(spark, tables_dir), read_table(spark, tables_dir, "codebook_vars"))


def young_unemployment_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change.young_unemployment_decomposition(read_persons(spark, tables_dir))


# Reports.

def answer_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What publishing the newest extract would change in the labour report."""
    persons = read_persons(spark, tables_dir)
    revised = ingest.with_newest_extract(persons, read_table(spark, tables_dir, "extract_lines"), read_table(spark, tables_dir, "codebook_vars"))
    return reports.answer_revisions(persons, revised)


def publish_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answers that are published together with the person table once the newest extract is merged into it."""
    root = work_dir(spark, "published")
    publishing.start(read_persons(spark, tables_dir), root)
    publishing.publish_extract(read_table(spark, tables_dir, "extract_lines"), read_table(spark, tables_dir, "codebook_vars"), root)
    return publishing.read_published(spark, root)[1]


def labour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.labour_report(read_persons(spark, tables_dir))


def findings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.findings_by_year(read_persons(spark, tables_dir))


def gap_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.gap_change(read_persons(spark, tables_dir))


def grad_wage_gap_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.grad_wage_gap_change(read_persons(spark, tables_dir))


def household_weight_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return households.household_weight_totals(read_persons(spark, tables_dir))


def couple_earners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return households.couple_earners(read_persons(spark, tables_dir), read_table(spark, tables_dir, "relationships"))


# Streams.  Each consumes its table as a stream source to the end
# (available-now trigger) with its checkpoint in a fresh work folder, then
# returns what the stream wrote.

def stream_ingest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_dir(spark, "stream-ingest")
    cb = read_table(spark, tables_dir, "codebook_vars")
    streams.await_all(streams.start_line_ingest(
        spark, table_source(tables_dir, "extract_lines"), cb, f"{base}/persons", f"{base}/quarantine",
        f"{base}/checkpoints", file_glob="*"))
    return streams.ingested_table(spark, f"{base}/persons", cb)


def stream_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_dir(spark, "stream-quality")
    streams.await_all(streams.start_line_quality(
        spark, table_source(tables_dir, "extract_lines"), read_table(spark, tables_dir, "codebook_vars"),
        f"{base}/out", f"{base}/checkpoints", file_glob="*"))
    return streams.line_quality_result(spark, f"{base}/out")


def stream_young_unemployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_dir(spark, "stream-rate")
    streams.await_all([streams.start_young_unemployment(
        spark, table_source(tables_dir, "persons"), f"{base}/out", f"{base}/checkpoints", file_glob="*")])
    return streams.young_unemployment_result(spark, f"{base}/out")
