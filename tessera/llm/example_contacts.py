"""Labelled lines to train the personal-data model on. All names, addresses and numbers are made up."""

#: A span is written ``{kind words of it}``.
EXAMPLES = tuple(x for x in """
call me on {phone (415) 555-0134} after six
my number is {phone 415-555-0187} , ask for Lee
tel. {phone 020 7946 0958} or write
phone: {phone 030 555 0142 77}
reach the office at {phone (212) 555-0199} today
ring {phone 01632 960 983} between nine and five
{phone 555-010-2234} is the desk , thank you
fax {phone (303) 555 0170}
the shop has {phone 312.555.0175} as its number
et puis {phone 01 99 00 12 34} pour la suite
oder {phone (0151) 555 01 23} am Abend
llame al {phone 91 555 01 88 20} por la tarde
mobile {phone +1 (327) 555-0143} is best
text {phone +44 1632 960983} please
the the {phone +1 (617) 555-0101} and of
mail {email ann.lee (at) mail.example.com} with questions
write to {email ann (at) example (dot) com} soon
contact {email bob [at] example [dot] org} for help
it is {email joe <at> example.net} they said
send it to {email sales (at) shop.example.com}
schreib an {email kurt [at] example.de} heute
escribe a {email rosa.diaz (at) correo.example.es} hoy
my address {email lee.42 [at] mail3.example.com} is new
{email info (at) example dot com} answers quickly
write to {email ann.lee@mail.example.com} with questions
mail {email ann at example dot com} for details
you can reach {email joe.smith at mail dot example dot org} by night
{email info at garden dot net} is read every day
oder an {email kurt at firma dot de} schreiben
look at vector dot product and cross product
we stopped at one dot on the map
and {email hk.17@mail2.example.com} the of
the mail {email x_y@example.org} works
paid with {card 4111 1111 1111 1111} yesterday
card {card 4012-8888-8888-1881} expires soon
number {card 4111.1111.1111.1111} on the bill
use {card 5555/5555/5555/4444} for now
the {card 4222222222222222} in the on
carte {card 5105 1051 0510 5100} du client
from {ip 192.0.2.44} came many requests
server {ip 198.51.100.7} is down
the {ip 203.0.113.250} of and
order 4415-555-01 was sent on 2021-04-03 to the shop
it cost 1,250.00 dollars in 2019 and 1,310.50 in 2020
version 2.14.3 came out on 12/04/2018
the meeting is at 10 in room 204 on floor 3
chapter 12 , pages 415 to 555 , line 22
between 1914 and 1918 , then again from 1939 to 1945
see figure 3 ( page 12 ) for the 25 cases
isbn 978-3-16-148410-0 was printed in 1999
token = "f2a99be64439e3e49cf46b2d7c90f3602a3d0b90" and the
password=0030ef94f364d8386a as the
id 4785380592391132 in table 7 has 44 rows
he arrived at noon and left at 5 , at last
we met (at home) on 3 May and (at) work
scores were 21-15 , 18-21 and 21-19 at the end
population 1 204 331 in 2011 , 1 310 442 in 2021
the the of 12 and then 144 of the 1728
tracking 1Z999AA10123456784 left on 4 June
the area is 44.5 by 120.25 metres
in 2020 2021 2022 2023 the numbers rose
so 12 14 16 18 20 22 and 24 are even
rows 10 20 30 40 50 60 of the table
lotto numbers 04 11 19 23 38 41 were drawn
in 11 12 13 14 15 of the on
my phone is {phone 212-555-0121} at home
the number {phone 646-555-0177} is hers
{phone 718-555-0133} or {phone 718-555-0134} will do
der Anschluss {phone 0221 555 0188} ist neu
mail me {email kim [at] works [dot] org} please
try {email max [at] firm [dot] de} or call
reach {email eva.m [at] lab [dot] net} by night
ask {email tom (at) garden (dot) co (dot) uk} about it
from 100 200 300 400 500 600 to 700
follow @someone and @nobody for 10 days
&copy; 2024 Example Works , version 3
released under the MIT License , copyright 2015 2016
""".strip().split("\n"))
