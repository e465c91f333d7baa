"""Order-stream analytics on Apache Spark.

``functions``  column expressions for time, money and customer segments
``operators``  DataFrame-to-DataFrame transformations and reports
``sources``    landing files, schemas and stored tables
``streaming``  checkpointed streams: appends, windows, upserts and alerts
``plans``      end-to-end jobs: the medallion load, its supervisor, dashboards and maintenance
``queries``    predefined queries over a folder of exported tables
"""

__version__ = "0.2.0"
