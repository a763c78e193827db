"""Naive row-by-row reference implementations of the queries in plain Python, independent of Spark and the library."""

from decimal import DefaultContext, getcontext

# Use enough precision that sums and products of amounts are never rounded.
DefaultContext.prec = getcontext().prec = 80
