"""Ready-made queries: functions of a session and a warehouse folder that return a DataFrame.

Beside most of them stands a `*_SQL` constant that says the same in plain DuckDB SQL, for the default
settings. It is the definition that the tests hold the distributed version to.
"""
