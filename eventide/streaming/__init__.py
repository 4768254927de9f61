"""Checkpointed Structured Streaming versions of the analyses.

Every job takes a source folder of Parquet files (new files are new data), a
checkpoint folder and an output folder. A run takes what has arrived and stops, or
with a trigger interval goes on until it is stopped; a later run with the same
checkpoint resumes where the last one left off. A drain closes every open window
and settles every open order by what is known; the stream can go on afterwards,
and only rows that belong to closed windows are late then.
"""
