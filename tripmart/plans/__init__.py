"""The warehouse models and the jobs that load, build, check and publish them."""
