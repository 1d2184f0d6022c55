"""reelgrid: identify, fingerprint and describe video-advert media with Spark.

A creative manifest (URL, market, provider, MIME type) goes in; one typed
result row per creative comes out, carrying its identity, content hash,
audio fingerprint, speech transcript and on-screen text.  Every step is a
DataFrame operator: relational steps use Spark's own joins, windows and
aggregates, and signal processing runs on Arrow batches with NumPy.

Packages:
  sources    - readers for the manifest, staged media and fetched URLs
  functions  - column expressions and NumPy kernels shared by operators
  operators  - DataFrame -> DataFrame steps (assets, audio, fingerprint,
               speech, video, stage logs, model inference)
  plans      - whole jobs over a data folder, one per published query
  streaming  - incremental ingestion and monitoring jobs
"""

__version__ = "0.1.0"
