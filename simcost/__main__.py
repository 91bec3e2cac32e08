"""Entry point for `python -m simcost` and spark-submit."""

from simcost.cli import main

if __name__ == "__main__":
    main()
