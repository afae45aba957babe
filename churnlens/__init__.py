"""Subscription churn analytics on Spark.

Monthly subscriber flow (overall, by plan, state, tenure band or any segment),
a labelled contract base with look-back windows, drivers of churn from billing,
support, network and usage facts, audits of the raw star schema, conformed
loads, streaming refreshes and Brazilian-locale CSV exports, all expressed with
built-in DataFrame operations so the same code runs on a laptop or a cluster.
"""
