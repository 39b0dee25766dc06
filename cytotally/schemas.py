"""Trial constants and the schemas of the input and base tables."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Dataset:
    """A named table or report, with its DDL schema string and storage layout.

    Loads and merges sort each file by `sorted_by`, so that Parquet predicate pushdown can skip other cohorts.
    """

    name: str
    schema: str
    format: str = "parquet"
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def renamed(self, name: str, **changes) -> Dataset:
        return replace(self, name=name, **changes)

    def extended(self, fields: str) -> Dataset:
        return replace(self, schema=f"{self.schema}, {fields}")


# Cell count columns, in the order used by deliveries and reports.
POPULATIONS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# The display name of each population.
POPULATION_LABELS = dict(
    zip(POPULATIONS, ("B Cell", "CD8 T-Cell", "CD4 T-Cell", "NK Cell", "Monocyte"))
)

# Columns whose values are mostly unique.
HIGH_CARDINALITY_COLUMNS = (
    "sample",
    "subject",
    *POPULATIONS,
    "total_count",
    "count",
    "percentage",
)

DAY = "time_from_treatment_start"
BASELINE_DAY = 0
SCHEDULED_DAYS = (0, 7, 14)

ATTRIBUTE_FIELDS = (
    "condition string, age bigint, sex string, treatment string, response string"
)
COUNT_FIELDS = ", ".join(f"{population} bigint" for population in POPULATIONS)
MEASUREMENT_FIELDS = f"sample_type string, {DAY} bigint, {COUNT_FIELDS}"

SUBJECTS = Dataset(
    "subjects",
    f"subject string, project string, {ATTRIBUTE_FIELDS}",
    key=("subject",),
    sorted_by=("condition", "treatment"),
)
SAMPLES = Dataset(
    "samples",
    f"sample string, subject string, {MEASUREMENT_FIELDS}",
    key=("sample",),
    sorted_by=("sample_type", DAY),
)

# A denormalized delivery: one row per sample, with its subject's attributes repeated.
DELIVERY = Dataset(
    "cell_counts",
    f"project string, subject string, {ATTRIBUTE_FIELDS}, sample string, {MEASUREMENT_FIELDS}",
)
DELIVERY_LINES = Dataset(
    "count_file_lines", "file_name string, line_no bigint, line_text string"
)

# Lookup tables of allowed values, keyed by column name.
LOOKUPS = {
    column: Dataset(f"{column}_ref", "name string")
    for column in ("condition", "treatment", "sample_type")
}

# Laboratory message feed. A retraction only identifies the sample; other message kinds include a result.
FEED = Dataset(
    "sample_feed",
    "message_id bigint, message_kind string, sent_at timestamp, measured_at timestamp, "
    + SAMPLES.schema,
)
IS_RESULT = "message_kind <> 'retract'"

# Registry change feed. A withdrawal only identifies the subject; other amendment kinds include the full row.
AMENDMENTS = Dataset(
    "subject_amendments",
    f"amendment_id bigint, amendment_kind string, amended_at timestamp, {SUBJECTS.schema}",
)
IS_WITHDRAWAL = "amendment_kind = 'withdraw'"

# Clinic event log of treatment starts, assessments and other contacts.
FOLLOW_UP = Dataset(
    "follow_up",
    "entry_id bigint, entry_kind string, subject string, seen_at timestamp, response string",
)
