"""Run a job with `python -m rainspark`, or pass this file to `spark-submit`."""

from rainspark.cli import main

if __name__ == "__main__":
    main()
