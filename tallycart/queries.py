"""All named queries. Each takes a session and a data folder and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from tallycart.graph import queries as graphs
from tallycart.jobs import queries as jobs
from tallycart.loads import queries as loads
from tallycart.models import queries as models
from tallycart.operators import queries as analyses
from tallycart.sketches import queries as sketches
from tallycart.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (jobs, loads, analyses, streams, sketches, graphs, models)
    for name, query in vars(module).items()
    if isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
