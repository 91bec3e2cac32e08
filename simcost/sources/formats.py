"""Reader and writer options that let data round-trip through text formats."""

_ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}

WRITE_OPTIONS = {
    "parquet": {},
    "json": {"timestampNTZFormat": _ISO_SECONDS_FORMAT, "ignoreNullFields": "false"},
    "csv": {
        **_CSV_OPTIONS,
        "timestampNTZFormat": _ISO_SECONDS_FORMAT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV files are not splittable, so limit how much a single task has to read.
        "maxRecordsPerFile": "1000000",
    },
}

READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "multiLine": "true",
        # An unquoted empty field is always null. Using a Unicode noncharacter as the null token
        # stops the reader from also treating quoted empty strings as null.
        "nullValue": "\uffff",
    },
}
