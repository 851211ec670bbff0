"""Entry point for `python -m chalkline`, or `spark-submit chalkline/__main__.py` on a cluster."""

from chalkline.cli import main

if __name__ == "__main__":
    main()
