"""examforge: a Spark-native exam-results warehouse.

Turns coded registration microdata and its yearly data dictionary into a typed star
schema (one fact, four dimensions) and answers score and attendance questions on it.
"""

__version__ = "0.1.0"
