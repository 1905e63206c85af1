"""Job definitions. Each takes a SparkSession and an input directory, and returns a DataFrame.

Options are keyword arguments. Jobs that write output take ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. Date-dependent jobs take ``run_date``, which defaults to
``$FRIDAYRANK_RUN_DATE`` and then to today. Jobs that read the feature panel take ``panel_dir``,
the path of a table written by ``price_feature_panel``; if it is omitted, they build the panel
from the price log.
"""
