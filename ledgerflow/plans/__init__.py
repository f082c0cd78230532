"""The business jobs and reports, one package per subject.

In each package the topic modules hold the logic: reports are functions from tables to a DataFrame, and jobs
take a `Ledger` and commit to it. `queries` offers each of them as a function of a session and a data folder.
`sql` states the same results a second time in plain DuckDB SQL, which the tests compare them with.
"""
