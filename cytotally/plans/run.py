"""Orchestrate the trial analysis pipeline, from a flat CSV delivery to the saved reports.

Each completed stage writes a run record of its inputs and outputs under ``<store>/_runs``. Later
attempts skip the stage as long as that record still matches the delivery, the settings and the
store. Rerunning a stage creates new versions of its outputs, which invalidates downstream stages.

The load stage replaces two tables non-atomically, so it also writes a start marker beforehand.
Until the load completes, the tables may come from different deliveries, so other stages are blocked.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cytotally.operators.joins import union_all
from cytotally.plans import comparison, frequencies, load, subset
from cytotally.plans.cohort import Cohort
from cytotally.runtime import scratch_scope
from cytotally.schemas import BASELINE_DAY, DAY, POPULATIONS, SAMPLES, SUBJECTS, Dataset
from cytotally.sources import files
from cytotally.sources.store import Store

logger = logging.getLogger(__name__)

_LOAD_STARTED_MARKER = "load-begun"


@dataclass(frozen=True)
class Settings:
    """Pipeline settings. `strict` fails on invalid rows instead of reporting or quarantining them.

    Only the listed `populations` are plotted and tested. `single_line` declares that no field in
    the delivery contains a line break, which makes large files splittable.
    """

    delivery: str | None = None
    cohort: Cohort = Cohort()
    baseline_day: int = BASELINE_DAY
    alpha: float = comparison.ALPHA
    strict: bool = False
    populations: tuple[str, ...] = POPULATIONS
    single_line: bool = False


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. With `keeps_updates`, other jobs' updates to its outputs do not trigger a rerun."""

    name: str
    run: Callable[[Store, Settings], object]
    settings: tuple[str, ...]
    inputs: tuple[Dataset, ...]
    outputs: tuple[Dataset, ...]
    side_outputs: tuple[Dataset, ...] = ()
    keeps_updates: bool = False


def _run_load_stage(store: Store, settings: Settings) -> None:
    write_start_marker = partial(
        _write_run_record,
        store,
        _LOAD_STARTED_MARKER,
        _get_last_attempt(store, "started"),
    )
    load.load_delivery(
        store,
        settings.delivery,
        settings.strict,
        settings.single_line,
        write_start_marker,
    )


def _run_statistics_stage(store: Store, settings: Settings) -> None:
    points = comparison.read_saved_points(store, settings.cohort, settings.populations)
    comparison.save_statistics(store, points, settings.alpha)


STAGES = (
    Stage(
        "load",
        _run_load_stage,
        settings=("delivery", "strict"),
        inputs=(),
        outputs=(SUBJECTS, SAMPLES),
        side_outputs=(load.VIOLATIONS,),
        keeps_updates=True,
    ),
    Stage(
        "frequencies",
        lambda store, settings: frequencies.save_frequencies(store, settings.strict),
        settings=("strict",),
        inputs=(SAMPLES,),
        outputs=(frequencies.FREQUENCIES,),
        side_outputs=(frequencies.FAILED_TOTALS,),
    ),
    Stage(
        "statistics",
        _run_statistics_stage,
        settings=("cohort", "alpha", "populations"),
        inputs=(SUBJECTS, SAMPLES, frequencies.FREQUENCIES),
        outputs=(comparison.TEST_RESULTS,),
        side_outputs=(comparison.SIGNIFICANT_RESULTS, comparison.BOX_SUMMARY),
    ),
    Stage(
        "subset",
        lambda store, settings: subset.save_subset(
            store, settings.cohort, settings.baseline_day
        ),
        settings=("cohort", "baseline_day"),
        inputs=(SUBJECTS, SAMPLES),
        outputs=(
            subset.BASELINE_SUBSET,
            *[report.dataset for report in subset.HEAD_COUNT_REPORTS],
        ),
    ),
)
STAGE_NAMES = tuple(stage.name for stage in STAGES)
REPORT_STAGES = tuple(stage.name for stage in STAGES if stage.inputs)


def _delivery_fingerprint(store: Store, path: str | None) -> list:
    """Return the file count and a hash of paths, sizes and modification times. Reads only metadata."""
    if not path:
        raise ValueError("The load stage needs the path of a delivery.")
    listing = files.list_files(store.spark, path)
    return list(
        listing.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )


def _describe_inputs(store: Store, stage: Stage, settings: Settings) -> dict:
    input_state = json.loads(
        json.dumps({name: asdict(settings)[name] for name in stage.settings})
    )
    if "delivery" in input_state:
        input_state["files"] = _delivery_fingerprint(store, settings.delivery)
    return input_state | {
        dataset.name: store.paths(dataset) for dataset in stage.inputs
    }


def _describe_outputs(store: Store, stage: Stage) -> dict:
    return {
        dataset.name: store.paths(dataset)
        for dataset in stage.outputs + stage.side_outputs
    }


def _outputs_are_valid(store: Store, stage: Stage, recorded_outputs: dict) -> bool:
    """Check that the store holds the recorded outputs or, with `keeps_updates`, newer versions of them."""
    current_outputs = _describe_outputs(store, stage)
    if stage.keeps_updates:
        is_same_or_newer = all(
            current_outputs[name][-1:] >= paths[-1:]
            for name, paths in recorded_outputs.items()
        )
        return is_same_or_newer and not _is_load_incomplete(store)
    return current_outputs == recorded_outputs


def _read_last_record(store: Store, name: str) -> dict:
    record_paths = files.glob(
        store.spark, f"{files.escape_glob(store.root)}/_runs/*/{name}.json"
    )
    return (
        json.loads(files.read_text(store.spark, record_paths[-1]))
        if record_paths
        else {}
    )


def _get_last_attempt(store: Store, name: str) -> int:
    return _read_last_record(store, name).get("attempt", 0)


def get_last_load_attempt(store: Store) -> int:
    """Return the number of the last attempt that completed the load stage, or 0 if there is none."""
    return _get_last_attempt(store, "load")


def _is_load_incomplete(store: Store) -> bool:
    return _get_last_attempt(store, _LOAD_STARTED_MARKER) > get_last_load_attempt(store)


def require_complete_load(store: Store) -> None:
    """Raise ValueError if the last load was interrupted after it started replacing the tables."""
    if _is_load_incomplete(store):
        raise ValueError(
            f"A load into {store.root} was stopped half way. Run the load stage again first."
        )


def _write_run_record(store: Store, name: str, attempt: int, **content) -> None:
    record_json = json.dumps({"attempt": attempt, **content}, indent=2)
    files.write_text(
        store.spark, f"{store.root}/_runs/{attempt:06d}/{name}.json", record_json
    )


def run_trial(
    store: Store, settings: Settings, stages: Sequence[str] = STAGE_NAMES
) -> list[str]:
    """Run the named stages in order, skipping up-to-date ones, and return the names of those that ran.

    A failing stage raises, so later stages do not run. Call again to resume.
    """
    if unknown_stages := set(stages) - set(STAGE_NAMES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {STAGE_NAMES}."
        )
    attempt = _get_last_attempt(store, "started") + 1
    _write_run_record(store, "started", attempt, settings=asdict(settings))
    executed_stages = []
    for stage in (stage for stage in STAGES if stage.name in stages):
        if stage.inputs:
            require_complete_load(store)
        inputs = _describe_inputs(store, stage, settings)
        last_record = _read_last_record(store, stage.name)
        if last_record.get("inputs") == inputs and _outputs_are_valid(
            store, stage, last_record["outputs"]
        ):
            logger.info(
                "Stage %s is up to date from attempt %d",
                stage.name,
                last_record["attempt"],
            )
            continue
        logger.info("Running stage %s, attempt %d", stage.name, attempt)
        with scratch_scope(store.spark):
            stage.run(store, settings)
        outputs = _describe_outputs(store, stage)
        _write_run_record(store, stage.name, attempt, inputs=inputs, outputs=outputs)
        for paths in outputs.values():
            logger.info("Saved %s", paths[-1])
        executed_stages.append(stage.name)
    return executed_stages


def get_run_status(store: Store, side_outputs: bool = False) -> DataFrame:
    """Return each main `output` with its `stage`, the `attempt` that completed it, and its `row_count`.

    Set `side_outputs` to also include side outputs, such as violations and quarantined rows.
    """
    return union_all(
        store.read(dataset, missing_ok=True).select(
            lit(dataset.name).alias("output"),
            lit(stage.name).alias("stage"),
            lit(_read_last_record(store, stage.name).get("attempt"))
            .cast("bigint")
            .alias("attempt"),
            expr("count(*) AS row_count"),
        )
        for stage in STAGES
        for dataset in stage.outputs + (stage.side_outputs if side_outputs else ())
    )


def union_reports(reports: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Union test and head count reports, adding the `report` name and renaming each first column to `label`."""
    combined_df = union_all(
        report_df.withColumnRenamed(dataset.columns[0], "label").withColumn(
            "report", lit(dataset.name)
        )
        for dataset, report_df in reports.items()
    )
    return combined_df.select("report", "label", DAY, "count", "p_value", "p_adj")


def read_saved_reports(store: Store) -> DataFrame:
    """Read the saved test results and the three head count reports, combined with `union_reports`."""
    datasets = [
        comparison.TEST_RESULTS,
        *[report.dataset for report in subset.HEAD_COUNT_REPORTS],
    ]
    return union_reports({dataset: store.read(dataset) for dataset in datasets})
