"""Jobs: each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame. Reference SQL constants beside a job state the
same result in DuckDB's dialect over the raw tables; the tests compare the two."""
