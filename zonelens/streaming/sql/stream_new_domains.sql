SELECT domain, tld FROM ({{listed}})
