from marketwake.catalog import get_module_jobs
from marketwake.cli import main
from marketwake.llm import jobs

if __name__ == "__main__":
    main(offered=get_module_jobs(jobs))
