"""Named queries. Each is a function of a session and the folder that holds the input tables,
and takes `settings` too if years or thresholds matter to it.

A query that hands over through files keeps them in a scratch folder for the life of the
application; use `mailtremor.jobs` to keep such files. Beside each module, `*_sql.py` states the
same results in plain DuckDB SQL, which the tests compare with.
"""
