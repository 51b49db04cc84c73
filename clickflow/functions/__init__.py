"""Column expressions shared by the operators: time parsing, exact money sums,
survivor ordering and journey stages. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from clickflow.functions.money import exact_sum
from clickflow.functions.timeparse import parse_iso_instant, utc_day

__all__ = ["exact_sum", "parse_iso_instant", "utc_day"]
