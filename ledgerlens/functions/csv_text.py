"""CSV text: one record per line, parsed by Spark's CSV expression engine."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quote and escape rules of the statement files and report snapshots: '"'
# encloses a field, a doubled '"' inside stands for one quote, and nothing is
# trimmed.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options that make Spark's CSV reader return every line whole, as one field: a separator and a quote that Unicode
# reserves as never being characters.  The reader still skips each file's header line, and lines of blanks only.
WHOLE_LINES = {"sep": "\ufdd0", "quote": "\ufdd1", "escape": "\ufdd1", "header": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# The inside of a quoted field, doubled quotes included.  Nothing in it is tried twice, so a field of any length is read.
_INSIDE = r'"[^"]*+(?:""[^"]*+)*+'

# One CSV field at a time, each match starting at the ',' before it: a quoted field, or a run of non-comma text.
_FIELD = rf',({_INSIDE}"|[^,]*+)'

# The first six fields of a line.  A quoted field may carry text after its closing quote up to the next comma; one that
# never closes takes the rest of the line.
_SIXTH = rf'(?:{_INSIDE}(?:"[^,]*+|\z)|[^,]*+)'
_FIRST_SIX = rf"^{_SIXTH}(?:,{_SIXTH}){{0,5}}"


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return left by CRLF files."""
    return F.regexp_replace(line, r"\r\z", "")


def csv_record(line: Column, schema: T.StructType) -> Column:
    """Parse one CSV line into a struct of ``schema``'s positional fields, six at most.

    Missing and empty fields come back null; fields beyond the schema are
    dropped, and a line with very many of them never fails the parse.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    # The CSV engine refuses records of very many fields, so it gets no more than the schema can use.
    body = F.regexp_extract(strip_carriage_return(line), _FIRST_SIX, 0)
    return F.from_csv(body, ddl, CSV_OPTIONS)


def csv_fields(line: Column) -> Column:
    """Parse one CSV line into an array of all its fields, '' for empty ones.

    Used where the number of fields is not known in advance, as for report
    snapshots whose header names their own columns.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), strip_carriage_return(line)), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
