"""The jobs.  Each public function takes (spark, data_dir, parameters...) and
returns a DataFrame; nothing is collected unless a job's point is a small report.

* ``sightings``  decoding, rejects and per-row views of the sensor feed
* ``offers``     the nearby-offers job and the reports built on offers
* ``live``       the live offer job run over the log, topics, backfill, exports
* ``monitoring`` feed quality, traffic, lateness, visits, reconciliation
* ``profiles``   the profile master: checks, copies, distributions, features
* ``exports``    store export ingestion, quarantine and the master upsert
* ``segments``   published segments attached to customers and summarised
* ``quality``    silhouette of a segmentation
* ``bands``      evaluation of the published spend bands
* ``training``   training, evaluating and applying the two models

Modules ending in ``_sql`` hold DuckDB SQL stating what the jobs beside them
return; the tests compare the two.
"""
