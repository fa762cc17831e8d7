"""Links between funds and companies: co-investment, duplicate identities and renamed funds."""
