"""Readers and writers. Paths can be any Hadoop-compatible URI: local disk, HDFS or an object store."""
