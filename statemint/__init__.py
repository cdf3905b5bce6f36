"""statemint: card-statement analytics on Apache Spark.

Loads decoded statement sheets into typed tables, infers each card's billing
cycles, restores the missing year on day-month dates and reports credit use
month over month, all as DataFrame functions and Spark SQL views.
"""

__version__ = "0.1.0"
