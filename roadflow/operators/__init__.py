"""Batch operators over readings, congestion windows, stations and requests.

Every operator takes and returns DataFrames and is lazy; the streaming jobs
reuse the same operators on streaming DataFrames where Spark allows it.
"""
