"""Checks that a resumed job has the same inputs as the original run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from marginscope.sources.files import SharedPath


class OutputConflictError(ValueError):
    """Raised when the output folder belongs to a run with different inputs."""


def claim_output(output_dir: SharedPath, **inputs: str | None) -> None:
    """Record the inputs in a new output folder, or validate them against those already recorded."""
    inputs_path = output_dir / "inputs.json"
    if not inputs_path.exists():
        inputs_path.create_json(inputs)
    recorded_inputs = inputs_path.read_json()
    if changed_keys := sorted(
        name for name in inputs if recorded_inputs.get(name) != inputs[name]
    ):
        raise OutputConflictError(
            f"{output_dir} belongs to a run that differs in {', '.join(changed_keys)}; give a new output folder"
        )


def compute_digest(rows: DataFrame) -> str:
    """Return an order-independent digest of all rows."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20, 0)")
    return "{}:{}".format(*rows.agg(count("*"), F.sum(row_hash)).first())
