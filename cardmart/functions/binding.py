"""Helpers that avoid rebuilding or re-evaluating column expressions."""

import functools
from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Expressions = TypeVar("Expressions")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced.

    Spark evaluates this without codegen. That suits the long customer and card cleaning rules,
    which together would generate a method too large for the JVM to JIT-compile.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def built_once(build: Callable[[], Expressions]) -> Callable[[], Expressions]:
    """Cache the expressions returned by ``build`` for the lifetime of the SparkContext.

    Each expression node costs several Py4J calls, and the cleaning rules for a source have
    hundreds of nodes.
    """
    cached_build = functools.lru_cache(maxsize=1)(lambda sc: build())
    return functools.wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))
