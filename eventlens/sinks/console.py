"""Console sink that prints labeled rows for manual inspection."""

from eventlens.sinks.tables import Table


def print_version(table: Table, version: int, label: str | None = None) -> None:
    """Print each row of a table version as ``label> values``, adding the output name, if any.

    Rows are fetched one partition at a time, so the whole version need not fit in driver memory.
    """
    df = table.read_version(version)
    output_dfs = {
        name: df.filter(condition) for name, condition in table.outputs.items()
    }
    for name, output_df in (output_dfs or {"": df}).items():
        prefix = " ".join(filter(None, [label, name])) or table.name
        for row in output_df.toLocalIterator():
            print(f"{prefix}> {', '.join(map(str, row))}")
