"""Save and load small fitted state, such as medians, coefficients and centroids."""

import json
from dataclasses import asdict, fields, is_dataclass
from typing import TypeVar

from pyspark.sql import SparkSession

from riskloom.session import create_local_df
from riskloom.sources.sinks import join_path

State = TypeVar("State")


def save_state(spark: SparkSession, state: object, folder: str, name: str) -> None:
    """Save a dataclass of plain values as one line of JSON. Doubles round-trip exactly."""
    json_df = create_local_df(spark, [(json.dumps(asdict(state)),)], "value string")
    json_df.write.mode("overwrite").text(join_path(folder, name))


def load_state(
    spark: SparkSession, state_type: type[State], folder: str, name: str
) -> State:
    """Load a dataclass saved by ``save_state``."""
    return _dataclass_from_dict(
        state_type, json.loads(spark.read.text(join_path(folder, name)).first().value)
    )


def _dataclass_from_dict(state_type: type[State], values: dict) -> State:
    nested_types = {
        field.name: field.type
        for field in fields(state_type)
        if is_dataclass(field.type)
    }
    return state_type(
        **values
        | {
            name: _dataclass_from_dict(field_type, values[name])
            for name, field_type in nested_types.items()
        }
    )
