from rollcall import cli
from rollcall.llm import jobs

cli.main(offered=cli.get_module_jobs(jobs), program=__package__)
