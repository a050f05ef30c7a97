"""End-to-end jobs. Each takes ``(spark, root)``, reads the tables it needs from ``root`` with
declared schemas, composes operators and returns the result as a lazy DataFrame (jobs that
write tables return what they wrote, as read back)."""
