"""Concise error messages for failed jobs."""

import re

# Match a bracketed Spark error class, or the exception class that ends a Python traceback.
_ERROR_LINE_PATTERN = re.compile(r"\[[A-Z_.]{5,}\]|^[\w.]+(Error|Exception|Conflict)\b")
_MAX_MESSAGE_LENGTH = 1000


def extract_root_cause(error: BaseException) -> str:
    """Return the root cause line of a chained exception, such as a streaming query failure."""
    lines = f"{type(error).__name__}: {error}".partition("\n=== ")[0].splitlines()
    causes = [line for line in lines if _ERROR_LINE_PATTERN.search(line)]
    return (causes[-1] if causes else lines[0]).strip(": ")[:_MAX_MESSAGE_LENGTH]
