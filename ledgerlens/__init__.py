"""ledgerlens: regulatory ratio analytics for bank balance sheets on Apache Spark.

The package turns submitted balance sheets into capital adequacy (CAR),
liquidity coverage (LCR) and non-performing loan (NPL) ratios, grades them
against regulatory minimums and industry benchmarks, and produces the
comparison tables, report data, data-quality findings and streaming views a
supervisory data team needs.  Every operator takes and returns Spark
DataFrames built from Spark's own expressions, so the same code runs in local
mode and on a cluster.
"""

__all__ = ["rules"]
