"""The jobs. Each takes a session and the location of its input, and returns a DataFrame.

A job that writes does so only to its `target` store. Without a target it makes a trial run in
scratch space, and everything it was given stays as it is.
"""
