"""Profile the input data before modelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from destirank.operators.columns import union_all
from destirank.operators.profiling import (
    profile_ages,
    profile_missing_values,
    profile_values,
)
from destirank.runtime.session import map_concurrently
from destirank.schema import MODEL_INPUTS
from destirank.sources.tables import Inputs, write_table


def profile_inputs(inputs: Inputs, output: str) -> DataFrame:
    """Write the chart tables `missing`, `values` and `age`, and return their union with a `section` column."""
    tables = {name: inputs[name] for name in MODEL_INPUTS}
    sections = {
        "missing": union_all(
            *[profile_missing_values(name, df) for name, df in tables.items()]
        ),
        "values": profile_values(tables["train_users"]),
        "age": profile_ages(tables["train_users"]),
    }

    def write_section(name: str) -> DataFrame:
        return write_table(sections[name], f"{output}/{name}").select(
            F.lit(name).alias("section"), "*"
        )

    return union_all(*map_concurrently(inputs.spark, write_section, sections))
