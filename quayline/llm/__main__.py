from quayline.llm.cli import main

main()
