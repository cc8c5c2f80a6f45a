from quoteloom.cli import main
from quoteloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS}, module="quoteloom.llm")
