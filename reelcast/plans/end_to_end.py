"""End-to-end pipeline from film documents to scenario forecasts, run in resumable stages."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from reelcast import schemas
from reelcast.films import has_financials
from reelcast.models.selection import TrainingSettings
from reelcast.models.split import get_split_sizes
from reelcast.plans import collect, prepare, score, train
from reelcast.sources.tables import read_table
from reelcast.sources.versions import Version, get_current_version, new_version

log = logging.getLogger(__name__)

STAGES = ("flatten", "engineer", "train", "score")


class StageNotReadyError(RuntimeError):
    """Raised when a stage is run before its upstream stage has finished."""


@dataclass(frozen=True)
class ForecastRun:
    """A pipeline run that writes each stage's output under ``folder`` for downstream stages to read.

    On success, a stage writes a completion marker (receipt) with its input fingerprint or settings and the
    version of the upstream marker. The stage counts as finished while these are unchanged, so new input
    reruns the stage that reads it, and rerunning a stage invalidates all downstream stages.
    """

    spark: SparkSession
    folder: str
    fetches: DataFrame
    scenarios: DataFrame
    settings: TrainingSettings = TrainingSettings()

    def run(self) -> DataFrame:
        """Run all unfinished stages and return :meth:`report`."""
        for stage in STAGES:
            if self.is_finished(stage):
                log.info("Skipping the finished stage '%s'.", stage)
            else:
                self.run_stage(stage)
        return self.report()

    def run_stage(self, stage: str) -> None:
        """Run a single stage, even if it has already finished."""
        upstream = _get_previous_stage(stage)
        if upstream and not self.is_finished(upstream):
            raise StageNotReadyError(
                f"Stage '{stage}' needs stage '{upstream}' to be finished."
            )
        handlers = {
            "flatten": self._flatten,
            "engineer": self._engineer,
            "train": self._train,
            "score": self._score,
        }
        log.info("Running stage '%s'.", stage)
        upstream_version = self._receipt(upstream).number if upstream else None
        with new_version(
            self.spark,
            self._receipts(stage),
            after=upstream_version,
            given=self._given.get(stage),
        ):
            handlers[stage]()

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage has completed and is up to date with its inputs and all upstream stages."""
        marker = self._receipt(stage)
        upstream = _get_previous_stage(stage)
        if marker is None or marker.notes["given"] != self._given.get(stage):
            return False
        return upstream is None or (
            self.is_finished(upstream)
            and marker.notes["after"] == self._receipt(upstream).number
        )

    def report(self) -> DataFrame:
        """Return the stored forecasts with row counts for the catalogue, training set and test set."""
        n_train, n_test = get_split_sizes(self._model_table())
        row_counts = {
            "n_films": self._catalogue().count(),
            "n_train": n_train,
            "n_test": n_test,
        }
        return read_table(self.spark, f"{self.folder}/scores/forecasts").select(
            "scenario_id",
            "budget",
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in row_counts.items()
            ),
            "model",
            "predicted_revenue",
            "roi_percent",
            "roi_band",
            "percentile",
        )

    @cached_property
    def _given(self) -> dict[str, str]:
        """Fingerprints of the external inputs and settings, keyed by stage."""
        return {
            "flatten": _compute_fingerprint(self.fetches),
            "train": repr(self.settings),
            "score": _compute_fingerprint(self.scenarios),
        }

    def _flatten(self) -> None:
        collect.flatten(self.fetches, f"{self.folder}/raw")

    def _engineer(self) -> None:
        prepare.engineer(self._catalogue(), f"{self.folder}/features")

    def _train(self) -> None:
        train.train(self._model_table(), f"{self.folder}/models", self.settings)

    def _score(self) -> None:
        score.score(
            self.scenarios,
            self._catalogue(),
            f"{self.folder}/models",
            f"{self.folder}/scores",
        )

    def _catalogue(self) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/raw/films", schemas.FILM).filter(
            has_financials()
        )

    def _model_table(self) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/features/model_table")

    def _receipts(self, stage: str) -> str:
        return f"{self.folder}/receipts/{stage}"

    def _receipt(self, stage: str) -> Version | None:
        return get_current_version(self.spark, self._receipts(stage))


def _compute_fingerprint(df: DataFrame) -> str:
    """Compute an order-independent fingerprint of the data in one scan, without shuffling the rows."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(xxhash64(*sorted(df.columns)).cast("decimal(38,0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def _get_previous_stage(stage: str) -> str | None:
    index = STAGES.index(stage)
    return STAGES[index - 1] if index else None
