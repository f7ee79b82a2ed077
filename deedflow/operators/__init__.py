"""DataFrame transforms: normalisation, roll-ups, dashboard and per-request queries, audits,
monitoring and the weekly history. The ``*_sql`` modules state the same results in DuckDB SQL
for the tests."""
