"""footfall: customer segmentation and proximity offers on Spark.

The package learns from a mall's customer profiles (a spending-score model and a
k-means segmentation), and applies published or trained models to raw sensor
messages so that every nearby customer gets the offer of their segment.  It also
profiles and cleans the profile master, ingests store exports, and monitors the
sensor feed.

Layout:

* ``footfall.sources``    table readers, message sources and sinks (files or Kafka)
* ``footfall.functions``  column expressions (gender codes, wire formats, offers)
* ``footfall.operators``  DataFrame -> DataFrame building blocks
* ``footfall.models``     spend forest and segment k-means: fit, save, load, score
* ``footfall.plans``      the jobs, each a function of (spark, data_dir, ...)
* ``footfall.streaming``  Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
