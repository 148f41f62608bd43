"""Channel-preference analytics on Spark.

Turns raw messaging feeds (SMS, email deliveries, the conversation log and
campaign sends) and sales lines into per-customer engagement and purchase
features, labels each customer by the channels they respond to, and trains
and applies a two-stage boosted-tree model that predicts ``email``, ``sms``,
``both`` or ``neither`` per message type.

Subpackages:

* ``sources``   - declared schemas, table readers and file scans
* ``functions`` - column expressions (address keys, windows, keyword rules)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``sinks``     - writers: stage tables, files, catalog tables
* ``plans``     - runnable jobs over a folder of source tables
* ``streaming`` - incremental versions of the engagement feeds
"""

DEFAULT_BRAND = "KW"
BRANDS = ("KW", "LX", "QP")
