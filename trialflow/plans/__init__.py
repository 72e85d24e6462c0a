"""End-to-end jobs.  Each takes ``(spark, root)``, reads the lab's tables under
``root`` and returns the result DataFrame; jobs that store tables also take an
output folder."""
