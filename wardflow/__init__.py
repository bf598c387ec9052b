"""wardflow: hospital admission/discharge analytics on Spark.

Raw ADT (admission, discharge, transfer) messages are landed as bronze text,
cleaned into a typed silver table, folded into a star schema with slowly
changing patient versions, stay state and an accumulating fact table, and
served as KPI views.  Every step is a DataFrame function so Catalyst can
prune, push down and plan joins; batch and streaming share the same code.
"""

__version__ = "0.1.0"
