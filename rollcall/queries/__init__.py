"""Predefined queries over a folder of input tables.

Each query is a function ``(spark, folder, policy=EXAMPLE_POLICY)`` that returns a DataFrame.
Queries write only to the application's scratch folder. For persistent output, use the jobs in
``rollcall.plans`` or the monitors in ``rollcall.streaming``, which take an output folder.
"""
