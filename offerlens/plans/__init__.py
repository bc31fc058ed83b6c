"""Jobs: each takes a Spark session and the folder holding the raw tables and
returns a DataFrame. Jobs that persist a stage table write it below the
session's checkpoint folder and return the table as read back."""
