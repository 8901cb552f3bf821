"""Inline validation that fails a write on invalid rows, avoiding an extra pass over the data."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F

_ERROR_PREFIX = "load refused: "


def load_error_expr(message: Column) -> Column:
    """Return an expression that fails the job with ``message`` when evaluated."""
    return F.raise_error(F.concat(F.lit(_ERROR_PREFIX), message))


@contextmanager
def refusals_as(error_class: type[Exception]) -> Iterator[None]:
    """Re-raise job failures caused by :func:`load_error_expr` as ``error_class``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(
            f"{_ERROR_PREFIX}(.*?)(?: SQLSTATE|$)", str(error), re.MULTILINE
        ):
            raise error_class(match[1]) from error
        raise
