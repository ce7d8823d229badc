"""Read and write options for lossless round trips in each file format."""

_COMMON_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}

WRITE_OPTIONS = {
    "parquet": {},
    # Multiline CSV files are not splittable on read, so cap the number of records per file.
    "csv": {
        **_COMMON_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 500_000,
    },
}
READ_OPTIONS = {
    "parquet": {},
    # With a null sentinel that never occurs, unquoted empty fields are read as null and quoted ones as empty strings.
    "csv": {
        **_COMMON_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": "\0",
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
}
