"""Plans: writers, the daily and backfill runs, and one job per report or check.

Every job in ``cardwatch.plans.jobs`` takes ``(spark, root)``, where ``root`` is a folder
of the bank's stored input tables, and returns a DataFrame.
"""
