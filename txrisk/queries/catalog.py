"""Catalog of predefined queries, keyed by name."""

import inspect

from pyspark.sql import SparkSession

from txrisk.queries import (
    evaluation,
    features,
    labeling,
    loading,
    monitoring,
    requests,
    sampling,
    streams,
    training,
)
from txrisk.sources.tables import replace_table

QUERIES = {
    name: query
    for module in (
        loading,
        labeling,
        features,
        sampling,
        training,
        evaluation,
        monitoring,
        requests,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def describe_queries() -> str:
    """Return each query's name and the first line of its docstring."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a data folder and write the result to ``output``, or show its first rows if unset."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query {name!r}. The queries are {', '.join(sorted(QUERIES))}."
        )
    result_df = QUERIES[name](spark, data_dir)
    if output:
        replace_table(result_df, output)
    else:
        result_df.show(truncate=False)
